WITH x AS (
    SELECT list_pos, slug || '_' || CAST(generate_subscripts(publiccode.intendedAudience.scope, 1) AS VARCHAR) AS k, unnest(publiccode.intendedAudience.scope) AS v
    FROM catalogue_entries WHERE publiccode.intendedAudience.scope IS NOT NULL
)
SELECT k AS slug, arg_max(v, list_pos) AS software_audiences FROM x WHERE k IS NOT NULL GROUP BY k
