WITH x AS (
    SELECT DISTINCT list_pos, coalesce(list_avg(vitalityDataChart), 0.0) AS v, unnest(publiccode.categories) AS category
    FROM catalogue_entries
)
SELECT category, CAST(count(*) AS BIGINT) AS entries, avg(v) AS vitality
FROM x WHERE category IS NOT NULL GROUP BY category
