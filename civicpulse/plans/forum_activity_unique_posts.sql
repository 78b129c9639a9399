WITH copies AS (
    SELECT id, CASE WHEN regexp_full_match(substr(created_at, 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(created_at, 1, 10) AS DATE) END AS d, reads,
           coalesce((SELECT sum(coalesce(a.count, 1)) FROM unnest(actions_summary) AS t(a) WHERE a.id = 2), 0) AS likes
    FROM forum_records WHERE kind = 'post'
), posts AS (
    SELECT id, min(d) AS d, coalesce(max(reads), 0) AS reads, max(likes) AS likes FROM copies GROUP BY id
)
SELECT d AS "timestamp", CAST(count(*) AS BIGINT) AS num_posts, CAST(sum(likes) AS BIGINT) AS num_likes,
       CAST(sum(reads) AS BIGINT) AS num_reads
FROM posts WHERE d IS NOT NULL GROUP BY d
