WITH clean AS (
    SELECT item_pos, CASE WHEN regexp_matches(address, '^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$', 's') THEN regexp_extract(address, '^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$', 1, 's') ELSE address END AS addr, CASE WHEN regexp_matches(address, '^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$', 's') THEN regexp_extract(address, '^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$', 2, 's') END AS uuid,
           CASE WHEN vars['timestamp'] IS NULL THEN DATE '2021-11-15' ELSE CASE WHEN regexp_full_match(substr(vars['timestamp'], 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(vars['timestamp'], 1, 10) AS DATE) END END AS day,
           vars['enteSelect'] AS ente, vars['representative'] AS rep, vars['message'] AS message
    FROM newsletter_members WHERE subscribed
), firsts AS (
    SELECT addr, arg_min(clean, item_pos) AS r FROM clean GROUP BY addr
), kept AS (SELECT r.* FROM firsts), d AS (SELECT day AS "timestamp", CAST(count(*) AS BIGINT) AS total_subscriber,
       CAST(count_if(coalesce(ente = 'dipendente-administration', FALSE)) AS BIGINT) AS group_by_pa_employee,
       CAST(count_if(coalesce(ente = 'dirigente-administration', FALSE)) AS BIGINT) AS group_by_pa_executive,
       CAST(count_if(coalesce(ente = 'dirigente-it-administration', FALSE)) AS BIGINT) AS group_by_pa_it_executive,
       CAST(count_if(coalesce(ente = 'other', FALSE)) AS BIGINT) AS group_by_pa_other,
       CAST(count_if(coalesce(rep = 'public-administration', FALSE)) AS BIGINT) AS group_by_representative_pa,
       CAST(count_if(coalesce(rep = 'fornitore-it', FALSE)) AS BIGINT) AS group_by_representative_supplier,
       CAST(count_if(coalesce(rep = 'other', FALSE)) AS BIGINT) AS group_by_representative_other
FROM kept GROUP BY day)
SELECT "timestamp", total_subscriber AS new_subscribers,
       CAST(sum(total_subscriber) OVER (ORDER BY "timestamp" NULLS FIRST ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_subscribers
FROM d
