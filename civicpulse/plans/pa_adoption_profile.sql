WITH registry AS (
    SELECT DISTINCT ON (lower(cod_amm)) lower(cod_amm) AS code, des_amm AS name, "Regione" AS regione
    FROM pa_registry WHERE cod_amm IS NOT NULL ORDER BY lower(cod_amm), reg_pos DESC
), registered AS (
    SELECT lower(ipa) AS code, min(CASE WHEN "timestamp" IS NULL THEN DATE '2019-05-01'
               WHEN regexp_full_match(substr("timestamp", 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr("timestamp", 1, 10) AS DATE) END) AS registered
    FROM onboarding_registrations WHERE ipa IS NOT NULL GROUP BY ALL
), published AS (
    SELECT lower(publiccode.it.riuso.codiceIPA) AS code, count(*) AS published,
           min(CASE WHEN regexp_full_match(substr(publiccode.releaseDate, 1, 10), '\d{4}-\d{2}-\d{2}')
               THEN try_cast(substr(publiccode.releaseDate, 1, 10) AS DATE) END) AS first_release
    FROM catalogue_entries WHERE publiccode.it.riuso.codiceIPA IS NOT NULL GROUP BY ALL
), reused AS (
    SELECT code, count(DISTINCT list_pos) AS reused
    FROM (SELECT list_pos, lower(u) AS code FROM (SELECT list_pos, unnest(publiccode.usedBy) AS u FROM catalogue_entries))
    WHERE code IS NOT NULL GROUP BY code
), codes AS (
    SELECT code FROM registry UNION SELECT code FROM registered UNION SELECT code FROM published UNION SELECT code FROM reused
)
SELECT code, name, regione, registered, first_release, coalesce(published, 0) AS published, coalesce(reused, 0) AS reused
FROM codes LEFT JOIN registry USING (code) LEFT JOIN registered USING (code) LEFT JOIN published USING (code) LEFT JOIN reused USING (code)
