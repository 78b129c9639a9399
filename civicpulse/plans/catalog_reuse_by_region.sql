WITH lookup AS (
    SELECT lower(cod_amm) AS code, arg_max("Regione", reg_pos) AS regione, count(*) AS registry_rows
    FROM pa_registry WHERE cod_amm IS NOT NULL GROUP BY lower(cod_amm)
), regs AS (SELECT * FROM lookup WHERE regione IS NOT NULL AND regione <> ''), dim(regione) AS (VALUES ('Abruzzo'), ('Basilicata'), ('Calabria'), ('Campania'), ('Emilia-Romagna'), ('Friuli-Venezia Giulia'), ('Lazio'), ('Liguria'), ('Lombardia'), ('Marche'), ('Molise'), ('Piemonte'), ('Puglia'), ('Sardegna'), ('Sicilia'), ('Toscana'), ('Trentino-Alto Adige/Südtirol'), ('Umbria'), ('Valle d''Aosta/Vallée d''Aoste'), ('Veneto')),
u AS (SELECT list_pos, lower(x) AS code FROM (SELECT list_pos, unnest(publiccode.usedBy) AS x FROM catalogue_entries) WHERE x IS NOT NULL),
per AS (SELECT r.regione, count(DISTINCT u.code) AS reusing_pas, count(DISTINCT u.list_pos) AS used_entries
        FROM u JOIN regs r ON r.code = u.code GROUP BY r.regione)
SELECT dim.regione, CAST(coalesce(reusing_pas, 0) AS BIGINT) AS reusing_pas, CAST(coalesce(used_entries, 0) AS BIGINT) AS used_entries
FROM dim LEFT JOIN per USING (regione)
