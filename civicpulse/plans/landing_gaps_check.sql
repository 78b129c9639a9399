WITH feeds(feed, start) AS (
    VALUES ('web_totals community', DATE '2017-01-01'), ('web_country community', DATE '2017-01-01'),
           ('web_totals programme', DATE '2021-11-15'), ('web_country programme', DATE '2021-11-15')
    UNION ALL
    SELECT 'chat_members', min(CAST(run_at AS DATE)) FROM chat_member_runs HAVING count(*) > 0
), present AS (
    SELECT report || ' ' || site AS feed, try_cast(day AS DATE) AS d FROM report_rows WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}')
    UNION
    SELECT 'chat_members', CAST(run_at AS DATE) FROM chat_member_runs
), span AS (
    SELECT feed, CAST(unnest(generate_series(start, DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS d FROM feeds
), missing AS (
    SELECT feed, d, d - CAST(row_number() OVER (PARTITION BY feed ORDER BY d) AS INTEGER) AS island
    FROM span ANTI JOIN present USING (feed, d)
)
SELECT feed, min(d) AS first_missing, max(d) AS last_missing, count(*) AS days FROM missing GROUP BY feed, island
