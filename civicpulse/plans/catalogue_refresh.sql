SELECT 'catalog_daily' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
WITH dated AS (
    SELECT list_pos, slug, vitalityDataChart AS chart, publiccode.usedBy AS used_by,
           lower(publiccode.it.riuso.codiceIPA) AS code, publiccode.it.riuso.codiceIPA AS raw_code, CASE WHEN regexp_full_match(substr(publiccode.releaseDate, 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(publiccode.releaseDate, 1, 10) AS DATE) END AS day
    FROM catalogue_entries
), entries AS (SELECT * FROM dated WHERE day IS NOT NULL),
used AS (
    SELECT list_pos, day, lower(u) AS code FROM (SELECT list_pos, day, unnest(used_by) AS u FROM entries) WHERE u IS NOT NULL
), base AS (
    SELECT day, count(*) AS n, count_if(coalesce(raw_code IS NOT NULL, FALSE)) AS reuse, count_if(coalesce(coalesce(len(used_by), 0) > 0, FALSE)) AS reusing,
           avg(coalesce(list_avg(chart), 0.0)) AS vitality
    FROM entries GROUP BY day
), pas AS (
    SELECT d, count(*) AS n FROM (SELECT code, arg_min(day, list_pos) AS d FROM entries WHERE code IS NOT NULL GROUP BY code) GROUP BY d
), reusing AS (
    SELECT d, count(*) AS n FROM (SELECT code, arg_min(day, list_pos) AS d FROM used GROUP BY code) GROUP BY d
)
SELECT base.day AS "timestamp", CAST(coalesce(pas.n, 0) AS BIGINT) AS num_pas, CAST(base.n AS BIGINT) AS num_softwares,
       CAST(reuse AS BIGINT) AS num_softwares_reuse, CAST(base.reusing AS BIGINT) AS num_softwares_reusing, vitality,
       CAST(coalesce(reusing.n, 0) AS BIGINT) AS num_pas_reusing
FROM base LEFT JOIN pas ON pas.d = base.day LEFT JOIN reusing ON reusing.d = base.day
)
UNION ALL
SELECT 'catalog_by_region' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
WITH lookup AS (
    SELECT lower(cod_amm) AS code, arg_max("Regione", reg_pos) AS regione, count(*) AS registry_rows
    FROM pa_registry WHERE cod_amm IS NOT NULL GROUP BY lower(cod_amm)
), regs AS (SELECT * FROM lookup WHERE regione IS NOT NULL AND regione <> ''), dim(regione) AS (VALUES ('Abruzzo'), ('Basilicata'), ('Calabria'), ('Campania'), ('Emilia-Romagna'), ('Friuli-Venezia Giulia'), ('Lazio'), ('Liguria'), ('Lombardia'), ('Marche'), ('Molise'), ('Piemonte'), ('Puglia'), ('Sardegna'), ('Sicilia'), ('Toscana'), ('Trentino-Alto Adige/Südtirol'), ('Umbria'), ('Valle d''Aosta/Vallée d''Aoste'), ('Veneto')),
per AS (
    SELECT r.regione, count(DISTINCT e.code) AS num_pas, count(*) AS num_softwares
    FROM (SELECT lower(publiccode.it.riuso.codiceIPA) AS code FROM catalogue_entries WHERE publiccode.it.riuso.codiceIPA IS NOT NULL) e
    JOIN regs r ON r.code = e.code GROUP BY r.regione
)
SELECT dim.regione, CAST(coalesce(num_pas, 0) AS BIGINT) AS num_pas, CAST(coalesce(num_softwares, 0) AS BIGINT) AS num_softwares
FROM dim LEFT JOIN per USING (regione)
)
UNION ALL
SELECT 'catalog_categories' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
WITH x AS (
    SELECT list_pos, slug || '_' || CAST(generate_subscripts(publiccode.categories, 1) AS VARCHAR) AS k, unnest(publiccode.categories) AS v
    FROM catalogue_entries WHERE publiccode.categories IS NOT NULL
)
SELECT k AS slug, arg_max(v, list_pos) AS software_categories FROM x WHERE k IS NOT NULL GROUP BY k
)
UNION ALL
SELECT 'catalog_audiences' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
WITH x AS (
    SELECT list_pos, slug || '_' || CAST(generate_subscripts(publiccode.intendedAudience.scope, 1) AS VARCHAR) AS k, unnest(publiccode.intendedAudience.scope) AS v
    FROM catalogue_entries WHERE publiccode.intendedAudience.scope IS NOT NULL
)
SELECT k AS slug, arg_max(v, list_pos) AS software_audiences FROM x WHERE k IS NOT NULL GROUP BY k
)
UNION ALL
SELECT 'onboarding_daily' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
WITH regs AS (
    SELECT entry_pos, ipa, CASE WHEN "timestamp" IS NULL THEN DATE '2019-05-01' ELSE CASE WHEN regexp_full_match(substr("timestamp", 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr("timestamp", 1, 10) AS DATE) END END AS day
    FROM onboarding_registrations
), codes AS (
    SELECT DISTINCT lower(publiccode.it.riuso.codiceIPA) AS code FROM catalogue_entries WHERE publiccode.it.riuso.codiceIPA IS NOT NULL
)
SELECT day AS "timestamp", CAST(count(*) AS BIGINT) AS num_pas,
       CAST(count_if(coalesce(lower(ipa) IN (SELECT code FROM codes), FALSE)) AS BIGINT) AS num_pas_with_softwares
FROM regs WHERE day IS NOT NULL GROUP BY day
)
