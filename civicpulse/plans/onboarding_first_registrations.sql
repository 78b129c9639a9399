WITH regs AS (
    SELECT entry_pos, ipa, CASE WHEN "timestamp" IS NULL THEN DATE '2019-05-01' ELSE CASE WHEN regexp_full_match(substr("timestamp", 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr("timestamp", 1, 10) AS DATE) END END AS day
    FROM onboarding_registrations
), r AS (SELECT * FROM regs WHERE day IS NOT NULL),
firsts AS (SELECT d, count(*) AS n FROM (SELECT lower(ipa) AS code, arg_min(day, entry_pos) AS d FROM r GROUP BY lower(ipa)) GROUP BY d),
totals AS (SELECT day, count(*) AS n FROM r GROUP BY day)
SELECT firsts.d AS "timestamp", CAST(firsts.n AS BIGINT) AS new_pas, CAST(totals.n - firsts.n AS BIGINT) AS repeat_registrations
FROM firsts JOIN totals ON totals.day = firsts.d
