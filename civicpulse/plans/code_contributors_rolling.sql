WITH dated AS (
    SELECT endpoint, repo, "commit".author.name AS author, pull_request IS NOT NULL AS has_pr, created_at,
           CASE WHEN regexp_full_match(substr(CASE WHEN endpoint = 'commits' THEN "commit".author.date ELSE created_at END, 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(CASE WHEN endpoint = 'commits' THEN "commit".author.date ELSE created_at END, 1, 10) AS DATE) END AS day
    FROM code_records
), counted AS (
    SELECT * FROM dated
    WHERE day IS NOT NULL AND day < DATE '2023-01-01'
      AND (endpoint IN ('repos', 'forks', 'commits') OR (endpoint = 'issues' AND has_pr))
), c AS (
    SELECT day, author FROM counted WHERE endpoint = 'commits' AND author IS NOT NULL
), days AS (SELECT DISTINCT day FROM c)
SELECT d.day AS "timestamp",
       CAST(count(DISTINCT c.author) AS BIGINT) AS contributors_28d,
       CAST(count(*) AS BIGINT) AS commits_28d
FROM days d JOIN c ON c.day BETWEEN d.day - INTERVAL 27 DAY AND d.day
GROUP BY d.day
