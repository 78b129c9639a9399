SELECT 'issuance_growth' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
SELECT CAST(trunc((sum(total) - sum(CASE WHEN year = 2016 THEN total END))
            / CAST(nullif(sum(CASE WHEN year = 2016 THEN total END), 0) AS DOUBLE) * 100.0) AS BIGINT) AS crescita
FROM identity_weekly WHERE feed = 'overall'
)
UNION ALL
SELECT 'issuance_details' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
SELECT *, CASE WHEN regexp_full_match(NUM_SETTIMANA, '\d{4}_\d{2}') AND TRY_CAST(substr(NUM_SETTIMANA, 6, 2) AS INTEGER) <= 53
     THEN CASE WHEN CAST(substr(NUM_SETTIMANA, 6, 2) AS INTEGER) = 0 THEN make_date(CAST(substr(NUM_SETTIMANA, 1, 4) AS INTEGER), 1, 1) - CAST(isodow(make_date(CAST(substr(NUM_SETTIMANA, 1, 4) AS INTEGER), 1, 1)) - 1 AS INTEGER)
     ELSE make_date(CAST(substr(NUM_SETTIMANA, 1, 4) AS INTEGER), 1, 1) + CAST((8 - isodow(make_date(CAST(substr(NUM_SETTIMANA, 1, 4) AS INTEGER), 1, 1))) % 7 AS INTEGER) + 7 * (CAST(substr(NUM_SETTIMANA, 6, 2) AS INTEGER) - 1) END END AS data, CASE FASCIA_ETA WHEN 1 THEN '18-24' WHEN 2 THEN '24-34' WHEN 3 THEN '35-44' WHEN 4 THEN '45-54' WHEN 5 THEN '55-64' WHEN 6 THEN '65-74' WHEN 7 THEN '>75' WHEN 8 THEN 'Sconosciuta' WHEN 9 THEN '18-24' END AS FASCIA_ETA_DESC, CASE SESSO WHEN 1 THEN 'Maschile' WHEN 2 THEN 'Femminile' WHEN 3 THEN 'Non dichiarato' END AS SESSO_DESC, CASE MODALITA_RILASCIO WHEN 1 THEN 'Online cie' WHEN 2 THEN 'Online webcam' WHEN 3 THEN 'Offline' END AS MODALITA_RILASCIO_DESC
FROM identity_requests
)
UNION ALL
SELECT 'issuance_by_age' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
WITH g AS (
    SELECT FASCIA_ETA AS code, coalesce(sum(ID_RILASCIATE), 0) AS s FROM identity_requests WHERE FASCIA_ETA IS NOT NULL GROUP BY FASCIA_ETA
), t AS (SELECT sum(total) AS target FROM identity_weekly WHERE feed = 'overall'),
d AS (SELECT sum(ID_RILASCIATE) AS denom FROM identity_requests),
sc AS (SELECT code, CAST(s * target AS DOUBLE) / CAST(nullif(denom, 0) AS DOUBLE) AS share, target FROM g, t, d)
SELECT code AS FASCIA_ETA, CASE code WHEN 1 THEN '18-24' WHEN 2 THEN '24-34' WHEN 3 THEN '35-44' WHEN 4 THEN '45-54' WHEN 5 THEN '55-64' WHEN 6 THEN '65-74' WHEN 7 THEN '>75' WHEN 8 THEN 'Sconosciuta' WHEN 9 THEN '18-24' END AS Fascia_eta,
       CASE WHEN code = (SELECT max(code) FROM sc) THEN share + greatest(target - (SELECT sum(share) FROM sc), 0.0) ELSE share END AS totale
FROM sc
)
UNION ALL
SELECT 'issuance_by_channel' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
WITH g AS (
    SELECT MODALITA_RILASCIO AS code, coalesce(sum(ID_RILASCIATE), 0) AS s FROM identity_requests WHERE MODALITA_RILASCIO IS NOT NULL GROUP BY MODALITA_RILASCIO
), t AS (SELECT sum(total) AS target FROM identity_weekly WHERE feed = 'overall'),
d AS (SELECT sum(ID_RILASCIATE) AS denom FROM identity_requests),
sc AS (SELECT code, CAST(s * target AS DOUBLE) / CAST(nullif(denom, 0) AS DOUBLE) AS share, target FROM g, t, d)
SELECT code AS MODALITA_RILASCIO, CASE code WHEN 1 THEN 'Online cie' WHEN 2 THEN 'Online webcam' WHEN 3 THEN 'Offline' END AS Modalita_rilascio,
       CASE WHEN code = (SELECT max(code) FROM sc) THEN share + greatest(target - (SELECT sum(share) FROM sc), 0.0) ELSE share END AS totale
FROM sc
)
UNION ALL
SELECT 'issuance_by_sex' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
WITH g AS (
    SELECT SESSO AS code, coalesce(sum(ID_RILASCIATE), 0) AS s FROM identity_requests WHERE SESSO IS NOT NULL GROUP BY SESSO
), t AS (SELECT sum(total) AS target FROM identity_weekly WHERE feed = 'overall'),
d AS (SELECT sum(ID_RILASCIATE) AS denom FROM identity_requests),
sc AS (SELECT code, CAST(s * target AS DOUBLE) / CAST(nullif(denom, 0) AS DOUBLE) AS share, target FROM g, t, d)
SELECT code AS SESSO, CASE code WHEN 1 THEN 'Maschile' WHEN 2 THEN 'Femminile' WHEN 3 THEN 'Non dichiarato' END AS sesso,
       CASE WHEN code = (SELECT max(code) FROM sc) THEN share + greatest(target - (SELECT sum(share) FROM sc), 0.0) ELSE share END AS totale
FROM sc
)
UNION ALL
SELECT 'weekly_provider_' || feed, CAST(count(*) * 9 AS BIGINT) FROM identity_weekly WHERE feed IN ('overall', 'eighteen') GROUP BY feed
