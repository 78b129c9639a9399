WITH commits AS (
    SELECT "commit".author.name AS author,
           CASE WHEN regexp_full_match(substr("commit".author.date, 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr("commit".author.date, 1, 10) AS DATE) END AS day
    FROM code_records WHERE endpoint = 'commits'
), months AS (
    SELECT DISTINCT author, CAST(date_trunc('month', day) AS DATE) AS month
    FROM commits WHERE author IS NOT NULL AND day < DATE '2023-01-01'
), firsts AS (SELECT author, min(month) AS cohort FROM months GROUP BY author),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_size, count(*) AS active,
       count(*) / cohort_size::DOUBLE AS share
FROM months JOIN firsts USING (author) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
