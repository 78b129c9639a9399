SELECT CAST(trunc((sum(total) - sum(CASE WHEN year = 2016 THEN total END))
            / CAST(nullif(sum(CASE WHEN year = 2016 THEN total END), 0) AS DOUBLE) * 100.0) AS BIGINT) AS crescita
FROM identity_weekly WHERE feed = 'overall'
