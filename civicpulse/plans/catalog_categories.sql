WITH x AS (
    SELECT list_pos, slug || '_' || CAST(generate_subscripts(publiccode.categories, 1) AS VARCHAR) AS k, unnest(publiccode.categories) AS v
    FROM catalogue_entries WHERE publiccode.categories IS NOT NULL
)
SELECT k AS slug, arg_max(v, list_pos) AS software_categories FROM x WHERE k IS NOT NULL GROUP BY k
