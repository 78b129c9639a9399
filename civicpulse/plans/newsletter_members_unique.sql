WITH clean AS (
    SELECT item_pos, CASE WHEN regexp_matches(address, '^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$', 's') THEN regexp_extract(address, '^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$', 1, 's') ELSE address END AS addr, CASE WHEN regexp_matches(address, '^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$', 's') THEN regexp_extract(address, '^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$', 2, 's') END AS uuid,
           CASE WHEN vars['timestamp'] IS NULL THEN DATE '2021-11-15' ELSE CASE WHEN regexp_full_match(substr(vars['timestamp'], 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(vars['timestamp'], 1, 10) AS DATE) END END AS day,
           vars['enteSelect'] AS ente, vars['representative'] AS rep, vars['message'] AS message
    FROM newsletter_members WHERE subscribed
), firsts AS (
    SELECT addr, arg_min(clean, item_pos) AS r FROM clean GROUP BY addr
), kept AS (SELECT r.* FROM firsts)
SELECT item_pos, addr AS address, uuid, day, ente AS "enteSelect", rep AS representative, replace(message, chr(10), '') AS message
FROM kept
