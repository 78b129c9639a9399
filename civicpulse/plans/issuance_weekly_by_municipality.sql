SELECT CASE WHEN regexp_full_match(NUM_SETTIMANA, '\d{4}_\d{2}') AND TRY_CAST(substr(NUM_SETTIMANA, 6, 2) AS INTEGER) <= 53
     THEN CASE WHEN CAST(substr(NUM_SETTIMANA, 6, 2) AS INTEGER) = 0 THEN make_date(CAST(substr(NUM_SETTIMANA, 1, 4) AS INTEGER), 1, 1) - CAST(isodow(make_date(CAST(substr(NUM_SETTIMANA, 1, 4) AS INTEGER), 1, 1)) - 1 AS INTEGER)
     ELSE make_date(CAST(substr(NUM_SETTIMANA, 1, 4) AS INTEGER), 1, 1) + CAST((8 - isodow(make_date(CAST(substr(NUM_SETTIMANA, 1, 4) AS INTEGER), 1, 1))) % 7 AS INTEGER) + 7 * (CAST(substr(NUM_SETTIMANA, 6, 2) AS INTEGER) - 1) END END AS data, COMUNE, CAST(sum(ID_RICHIESTE) AS BIGINT) AS requests,
       CAST(coalesce(sum(ID_RILASCIATE), 0) AS BIGINT) AS issued, CAST(count(*) AS BIGINT) AS rows
FROM identity_requests
WHERE coalesce(regexp_full_match(NUM_SETTIMANA, '\d{4}_\d{2}') AND TRY_CAST(substr(NUM_SETTIMANA, 6, 2) AS INTEGER) <= 53, FALSE)
GROUP BY ALL
