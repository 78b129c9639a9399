WITH x AS (
    SELECT DISTINCT list_pos, lower(publiccode.it.riuso.codiceIPA) AS code, unnest(publiccode.categories) AS category
    FROM catalogue_entries
)
SELECT category, CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT code) AS BIGINT) AS pas
FROM x WHERE category IS NOT NULL GROUP BY category
