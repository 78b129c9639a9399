WITH dated AS (
    SELECT list_pos, slug, vitalityDataChart AS chart, publiccode.usedBy AS used_by,
           lower(publiccode.it.riuso.codiceIPA) AS code, publiccode.it.riuso.codiceIPA AS raw_code, CASE WHEN regexp_full_match(substr(publiccode.releaseDate, 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(publiccode.releaseDate, 1, 10) AS DATE) END AS day
    FROM catalogue_entries
), entries AS (SELECT * FROM dated WHERE day IS NOT NULL),
used AS (
    SELECT list_pos, day, lower(u) AS code FROM (SELECT list_pos, day, unnest(used_by) AS u FROM entries) WHERE u IS NOT NULL
)
SELECT CAST(count_if(coalesce(raw_code IS NOT NULL, FALSE)) AS DOUBLE) / nullif(count(*), 0) AS num_reuse_percent,
       CAST(count_if(coalesce(coalesce(len(used_by), 0) > 0, FALSE)) AS DOUBLE) / nullif(count(*), 0) AS num_reusing_percent
FROM entries
