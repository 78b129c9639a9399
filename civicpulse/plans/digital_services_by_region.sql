WITH regions(regione) AS (
    VALUES ('Abruzzo'), ('Basilicata'), ('Calabria'), ('Campania'), ('Emilia-Romagna'), ('Friuli-Venezia Giulia'), ('Lazio'),
           ('Liguria'), ('Lombardia'), ('Marche'), ('Molise'), ('Piemonte'), ('Puglia'), ('Sardegna'), ('Sicilia'), ('Toscana'),
           ('Trentino-Alto Adige/Südtirol'), ('Umbria'), ('Valle d''Aosta/Vallée d''Aoste'), ('Veneto')
), cards AS (
    SELECT regione, sum(popolazione) AS population, sum(popolazione) FILTER (stato_comune = 'Installato') AS reached,
           sum(totale_cie_emesse) AS cards
    FROM card_rollout GROUP BY regione
), records AS (
    SELECT record_pos, feed, CASE feed WHEN 'migrated' THEN 0 WHEN 'premigration' THEN 1 ELSE 2 END AS prio,
           coalesce(fields['CODICEISTAT'], fields['codice_istat']) AS code,
           CASE WHEN feed = 'plan' THEN fields['regione'] ELSE fields['REGIONE'] END AS regione
    FROM migration_records WHERE feed IN ('migrated', 'premigration', 'plan')
), states AS (
    SELECT DISTINCT ON (code) code, regione, prio = 0 AS migrated FROM records WHERE code IS NOT NULL ORDER BY code, prio, record_pos
), moved AS (
    SELECT regione, count(*) AS municipalities, count_if(migrated) AS migrated FROM states GROUP BY regione
), registry AS (
    SELECT DISTINCT ON (lower(cod_amm)) lower(cod_amm) AS code, "Regione" AS regione
    FROM pa_registry WHERE cod_amm IS NOT NULL ORDER BY lower(cod_amm), reg_pos DESC
), published AS (
    SELECT regione, count(DISTINCT code) AS pas, count(*) AS softwares
    FROM (SELECT lower(publiccode.it.riuso.codiceIPA) AS code FROM catalogue_entries) JOIN registry USING (code) GROUP BY regione
), reused AS (
    SELECT regione, count(DISTINCT code) AS pas
    FROM (SELECT lower(u) AS code FROM (SELECT unnest(publiccode.usedBy) AS u FROM catalogue_entries)) JOIN registry USING (code)
    GROUP BY regione
)
SELECT regione, CAST(coalesce(population, 0) AS BIGINT) AS population, CAST(coalesce(reached, 0) AS BIGINT) AS reached,
       CAST(coalesce(cards.cards, 0) AS BIGINT) AS cards,
       CASE WHEN coalesce(population, 0) <> 0 THEN coalesce(reached, 0) * 100.0::DOUBLE / population END AS pct_reached,
       coalesce(municipalities, 0) AS municipalities, CAST(coalesce(moved.migrated, 0) AS BIGINT) AS migrated,
       CASE WHEN municipalities > 0 THEN moved.migrated * 100.0::DOUBLE / municipalities END AS pct_migrated,
       coalesce(published.pas, 0) AS publishing_pas, coalesce(softwares, 0) AS softwares, coalesce(reused.pas, 0) AS reusing_pas
FROM regions LEFT JOIN cards USING (regione) LEFT JOIN moved USING (regione)
LEFT JOIN published USING (regione) LEFT JOIN reused USING (regione)
