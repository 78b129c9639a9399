WITH w AS (SELECT feed, 'aurora_id' AS provider, week, year, aurora_id AS count, CASE WHEN week = 0 THEN make_date(year, 1, 1) - CAST(isodow(make_date(year, 1, 1)) - 1 AS INTEGER)
     ELSE make_date(year, 1, 1) + CAST((8 - isodow(make_date(year, 1, 1))) % 7 AS INTEGER) + 7 * (week - 1) END AS data FROM identity_weekly
UNION ALL
SELECT feed, 'boreale_id' AS provider, week, year, boreale_id AS count, CASE WHEN week = 0 THEN make_date(year, 1, 1) - CAST(isodow(make_date(year, 1, 1)) - 1 AS INTEGER)
     ELSE make_date(year, 1, 1) + CAST((8 - isodow(make_date(year, 1, 1))) % 7 AS INTEGER) + 7 * (week - 1) END AS data FROM identity_weekly
UNION ALL
SELECT feed, 'corallo_id' AS provider, week, year, corallo_id AS count, CASE WHEN week = 0 THEN make_date(year, 1, 1) - CAST(isodow(make_date(year, 1, 1)) - 1 AS INTEGER)
     ELSE make_date(year, 1, 1) + CAST((8 - isodow(make_date(year, 1, 1))) % 7 AS INTEGER) + 7 * (week - 1) END AS data FROM identity_weekly
UNION ALL
SELECT feed, 'delta_id' AS provider, week, year, delta_id AS count, CASE WHEN week = 0 THEN make_date(year, 1, 1) - CAST(isodow(make_date(year, 1, 1)) - 1 AS INTEGER)
     ELSE make_date(year, 1, 1) + CAST((8 - isodow(make_date(year, 1, 1))) % 7 AS INTEGER) + 7 * (week - 1) END AS data FROM identity_weekly
UNION ALL
SELECT feed, 'eridano' AS provider, week, year, eridano AS count, CASE WHEN week = 0 THEN make_date(year, 1, 1) - CAST(isodow(make_date(year, 1, 1)) - 1 AS INTEGER)
     ELSE make_date(year, 1, 1) + CAST((8 - isodow(make_date(year, 1, 1))) % 7 AS INTEGER) + 7 * (week - 1) END AS data FROM identity_weekly
UNION ALL
SELECT feed, 'fenice' AS provider, week, year, fenice AS count, CASE WHEN week = 0 THEN make_date(year, 1, 1) - CAST(isodow(make_date(year, 1, 1)) - 1 AS INTEGER)
     ELSE make_date(year, 1, 1) + CAST((8 - isodow(make_date(year, 1, 1))) % 7 AS INTEGER) + 7 * (week - 1) END AS data FROM identity_weekly
UNION ALL
SELECT feed, 'girasole' AS provider, week, year, girasole AS count, CASE WHEN week = 0 THEN make_date(year, 1, 1) - CAST(isodow(make_date(year, 1, 1)) - 1 AS INTEGER)
     ELSE make_date(year, 1, 1) + CAST((8 - isodow(make_date(year, 1, 1))) % 7 AS INTEGER) + 7 * (week - 1) END AS data FROM identity_weekly
UNION ALL
SELECT feed, 'helios' AS provider, week, year, helios AS count, CASE WHEN week = 0 THEN make_date(year, 1, 1) - CAST(isodow(make_date(year, 1, 1)) - 1 AS INTEGER)
     ELSE make_date(year, 1, 1) + CAST((8 - isodow(make_date(year, 1, 1))) % 7 AS INTEGER) + 7 * (week - 1) END AS data FROM identity_weekly
UNION ALL
SELECT feed, 'iride' AS provider, week, year, iride AS count, CASE WHEN week = 0 THEN make_date(year, 1, 1) - CAST(isodow(make_date(year, 1, 1)) - 1 AS INTEGER)
     ELSE make_date(year, 1, 1) + CAST((8 - isodow(make_date(year, 1, 1))) % 7 AS INTEGER) + 7 * (week - 1) END AS data FROM identity_weekly), per AS (
    SELECT feed, data, provider, coalesce(sum(count), 0) AS count FROM w GROUP BY ALL
)
SELECT feed, data, provider, CAST(count AS BIGINT) AS count,
       CAST(sum(count) OVER (PARTITION BY feed, data) AS BIGINT) AS week_total,
       CAST(count * 100 AS DOUBLE) / CAST(nullif(sum(count) OVER (PARTITION BY feed, data), 0) AS DOUBLE) AS share
FROM per
