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
