WITH m AS (SELECT *, CASE WHEN regexp_matches(address, '^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$', 's') THEN regexp_extract(address, '^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$', 1, 's') ELSE address END AS addr FROM newsletter_members),
v AS (SELECT lower(addr) AS low FROM m GROUP BY lower(addr) HAVING count(DISTINCT addr) > 1)
SELECT item_pos, 'no_uuid' AS rule, address AS value FROM m WHERE NOT regexp_matches(address, '^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$', 's')
UNION ALL SELECT item_pos, 'no_timestamp', NULL FROM m WHERE vars['timestamp'] IS NULL
UNION ALL SELECT item_pos, 'bad_timestamp', vars['timestamp'] FROM m WHERE vars['timestamp'] IS NOT NULL AND CASE WHEN regexp_full_match(substr(vars['timestamp'], 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(vars['timestamp'], 1, 10) AS DATE) END IS NULL
UNION ALL SELECT item_pos, 'no_role', NULL FROM m WHERE vars['enteSelect'] IS NULL
UNION ALL SELECT item_pos, 'case_variant', address FROM m WHERE lower(addr) IN (SELECT low FROM v)
