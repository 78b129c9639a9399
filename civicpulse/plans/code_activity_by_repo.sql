WITH dated AS (
    SELECT endpoint, repo, "commit".author.name AS author, pull_request IS NOT NULL AS has_pr, created_at,
           CASE WHEN regexp_full_match(substr(CASE WHEN endpoint = 'commits' THEN "commit".author.date ELSE created_at END, 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(CASE WHEN endpoint = 'commits' THEN "commit".author.date ELSE created_at END, 1, 10) AS DATE) END AS day
    FROM code_records
), counted AS (
    SELECT * FROM dated
    WHERE day IS NOT NULL AND day < DATE '2023-01-01'
      AND (endpoint IN ('repos', 'forks', 'commits') OR (endpoint = 'issues' AND has_pr))
)
SELECT repo, day AS "timestamp",
       CAST(count_if(coalesce(endpoint = 'commits', FALSE)) AS BIGINT) AS commits,
       CAST(count(DISTINCT CASE WHEN endpoint = 'commits' THEN author END) AS BIGINT) AS contributors,
       CAST(count_if(coalesce(endpoint = 'issues' AND has_pr, FALSE)) AS BIGINT) AS prs,
       CAST(count_if(coalesce(endpoint = 'forks', FALSE)) AS BIGINT) AS forks
FROM counted WHERE endpoint <> 'repos'
GROUP BY repo, day
