WITH e AS (
    SELECT list_pos, slug, publiccode.releaseDate AS rd, vitalityDataChart AS chart, publiccode.usedBy AS used_by,
           publiccode.it.riuso.codiceIPA AS code FROM catalogue_entries
), known AS (SELECT DISTINCT lower(cod_amm) AS code FROM pa_registry WHERE cod_amm IS NOT NULL),
rep AS (SELECT slug FROM e WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1)
SELECT list_pos, 'release_date' AS rule, rd AS value FROM e WHERE CASE WHEN regexp_full_match(substr(rd, 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(rd, 1, 10) AS DATE) END IS NULL
UNION ALL SELECT list_pos, 'vitality', NULL FROM e WHERE coalesce(len(chart), 0) = 0
UNION ALL SELECT list_pos, 'used_by', NULL FROM e WHERE used_by IS NULL
UNION ALL SELECT list_pos, 'ipa_unregistered', code FROM e WHERE code IS NOT NULL AND lower(code) NOT IN (SELECT code FROM known)
UNION ALL SELECT list_pos, 'slug_repeated', slug FROM e WHERE slug IN (SELECT slug FROM rep)
