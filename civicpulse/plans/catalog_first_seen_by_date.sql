WITH dated AS (
    SELECT list_pos, slug, vitalityDataChart AS chart, publiccode.usedBy AS used_by,
           lower(publiccode.it.riuso.codiceIPA) AS code, publiccode.it.riuso.codiceIPA AS raw_code, CASE WHEN regexp_full_match(substr(publiccode.releaseDate, 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(publiccode.releaseDate, 1, 10) AS DATE) END AS day
    FROM catalogue_entries
), entries AS (SELECT * FROM dated WHERE day IS NOT NULL),
used AS (
    SELECT list_pos, day, lower(u) AS code FROM (SELECT list_pos, day, unnest(used_by) AS u FROM entries) WHERE u IS NOT NULL
), days AS (SELECT DISTINCT day FROM entries),
pas AS (SELECT d, count(*) AS n FROM (SELECT code, min(day) AS d FROM entries WHERE code IS NOT NULL GROUP BY code) GROUP BY d),
reusing AS (SELECT d, count(*) AS n FROM (SELECT code, min(day) AS d FROM used GROUP BY code) GROUP BY d)
SELECT days.day AS "timestamp", CAST(coalesce(pas.n, 0) AS BIGINT) AS num_pas, CAST(coalesce(reusing.n, 0) AS BIGINT) AS num_pas_reusing
FROM days LEFT JOIN pas ON pas.d = days.day LEFT JOIN reusing ON reusing.d = days.day
