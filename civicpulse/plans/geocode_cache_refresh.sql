WITH rec AS (
    SELECT record_pos, feed, CASE feed WHEN 'migrated' THEN 0 WHEN 'premigration' THEN 1 ELSE 2 END AS prio,
           coalesce(fields['CODICEISTAT'], fields['codice_istat']) AS code,
           CASE WHEN feed = 'plan' THEN fields['nome_comune'] ELSE fields['DENOMINAZIONE'] END AS nome,
           CASE WHEN feed = 'plan' THEN fields['provincia'] ELSE fields['PROVINCIA'] END AS provincia,
           CASE WHEN feed = 'plan' THEN fields['regione'] ELSE fields['REGIONE'] END AS regione,
           fields AS f
    FROM migration_records WHERE feed IN ('migrated', 'premigration', 'plan')
), ids AS (
    SELECT code, arg_min(struct_pack(nome := nome, provincia := provincia, regione := regione), (prio, record_pos)) AS ident
    FROM rec WHERE code IS NOT NULL GROUP BY code
), mig AS (SELECT code, arg_max(f, record_pos) AS f FROM rec WHERE feed = 'migrated' AND code IS NOT NULL GROUP BY code),
pre AS (SELECT code, arg_max(f, record_pos) AS f FROM rec WHERE feed = 'premigration' AND code IS NOT NULL GROUP BY code),
plan AS (SELECT code, arg_max(f, record_pos) AS f FROM rec WHERE feed = 'plan' AND code IS NOT NULL GROUP BY code),
state AS (
    SELECT ids.code AS codice_istat, ident.nome AS nome, ident.provincia AS provincia, ident.regione AS regione,
           CASE WHEN plan.f['lat'] IS NULL OR trim(plan.f['lat']) = '' THEN NULL ELSE TRY_CAST(trim(plan.f['lat']) AS DOUBLE) END AS lat, CASE WHEN plan.f['lon'] IS NULL OR trim(plan.f['lon']) = '' THEN NULL ELSE TRY_CAST(trim(plan.f['lon']) AS DOUBLE) END AS lon,
           CASE WHEN plan.code IS NULL THEN 'Fornitore non pervenuto' ELSE plan.f['fornitore'] END AS fornitore,
           mig.code IS NOT NULL AS in_subentro,
           coalesce(
        CASE WHEN regexp_full_match(mig.f['DATA_SUBENTRO'], '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(mig.f['DATA_SUBENTRO'], '%d/%m/%Y')::DATE END,
        CASE WHEN regexp_full_match(mig.f['DATA_SUBENTRO'], '\d{1,2}-[A-Z]{3}-\d{2}') AND list_position(['GEN','FEB','MAR','APR','MAG','GIU','LUG','AGO','SET','OTT','NOV','DIC'], split_part(mig.f['DATA_SUBENTRO'], '-', 2)) > 0
             THEN try_strptime(CAST(2000 + CAST(split_part(mig.f['DATA_SUBENTRO'], '-', 3) AS INTEGER) AS VARCHAR) || '-' ||
                  lpad(CAST(list_position(['GEN','FEB','MAR','APR','MAG','GIU','LUG','AGO','SET','OTT','NOV','DIC'], split_part(mig.f['DATA_SUBENTRO'], '-', 2)) AS VARCHAR), 2, '0')
                  || '-' || lpad(split_part(mig.f['DATA_SUBENTRO'], '-', 1), 2, '0'), '%Y-%m-%d')::DATE END) AS data_subentro,
           CAST(coalesce(CASE WHEN mig.f['NUMERO_ABITANTI'] IS NULL OR trim(mig.f['NUMERO_ABITANTI']) = '' THEN 0 ELSE TRY_CAST(trim(mig.f['NUMERO_ABITANTI']) AS BIGINT) END, 0) AS BIGINT) AS abitanti_subentro,
           CAST(coalesce(CASE WHEN mig.f['NUMERO_SOGGETTI_AIRE'] IS NULL OR trim(mig.f['NUMERO_SOGGETTI_AIRE']) = '' THEN 0 ELSE TRY_CAST(trim(mig.f['NUMERO_SOGGETTI_AIRE']) AS BIGINT) END, 0) AS BIGINT) AS abitanti_subentro_aire,
           pre.code IS NOT NULL AS in_presubentro,
           coalesce(
        CASE WHEN regexp_full_match(pre.f['DATASUBENTRO'], '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(pre.f['DATASUBENTRO'], '%d/%m/%Y')::DATE END,
        CASE WHEN regexp_full_match(pre.f['DATASUBENTRO'], '\d{1,2}-[A-Z]{3}-\d{2}') AND list_position(['GEN','FEB','MAR','APR','MAG','GIU','LUG','AGO','SET','OTT','NOV','DIC'], split_part(pre.f['DATASUBENTRO'], '-', 2)) > 0
             THEN try_strptime(CAST(2000 + CAST(split_part(pre.f['DATASUBENTRO'], '-', 3) AS INTEGER) AS VARCHAR) || '-' ||
                  lpad(CAST(list_position(['GEN','FEB','MAR','APR','MAG','GIU','LUG','AGO','SET','OTT','NOV','DIC'], split_part(pre.f['DATASUBENTRO'], '-', 2)) AS VARCHAR), 2, '0')
                  || '-' || lpad(split_part(pre.f['DATASUBENTRO'], '-', 1), 2, '0'), '%Y-%m-%d')::DATE END) AS data_presubentro,
           CAST(coalesce(CASE WHEN pre.f['NUMEROABITANTI'] IS NULL OR trim(pre.f['NUMEROABITANTI']) = '' THEN 0 ELSE TRY_CAST(trim(pre.f['NUMEROABITANTI']) AS BIGINT) END, 0) AS BIGINT) AS abitanti_presubentro,
           coalesce(
        CASE WHEN regexp_full_match(plan.f['prima_data_subentro'], '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(plan.f['prima_data_subentro'], '%d/%m/%Y')::DATE END,
        CASE WHEN regexp_full_match(plan.f['prima_data_subentro'], '\d{1,2}-[A-Z]{3}-\d{2}') AND list_position(['GEN','FEB','MAR','APR','MAG','GIU','LUG','AGO','SET','OTT','NOV','DIC'], split_part(plan.f['prima_data_subentro'], '-', 2)) > 0
             THEN try_strptime(CAST(2000 + CAST(split_part(plan.f['prima_data_subentro'], '-', 3) AS INTEGER) AS VARCHAR) || '-' ||
                  lpad(CAST(list_position(['GEN','FEB','MAR','APR','MAG','GIU','LUG','AGO','SET','OTT','NOV','DIC'], split_part(plan.f['prima_data_subentro'], '-', 2)) AS VARCHAR), 2, '0')
                  || '-' || lpad(split_part(plan.f['prima_data_subentro'], '-', 1), 2, '0'), '%Y-%m-%d')::DATE END) AS stima_prima_data_subentro,
           coalesce(
        CASE WHEN regexp_full_match(plan.f['ultima_data_subentro'], '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(plan.f['ultima_data_subentro'], '%d/%m/%Y')::DATE END,
        CASE WHEN regexp_full_match(plan.f['ultima_data_subentro'], '\d{1,2}-[A-Z]{3}-\d{2}') AND list_position(['GEN','FEB','MAR','APR','MAG','GIU','LUG','AGO','SET','OTT','NOV','DIC'], split_part(plan.f['ultima_data_subentro'], '-', 2)) > 0
             THEN try_strptime(CAST(2000 + CAST(split_part(plan.f['ultima_data_subentro'], '-', 3) AS INTEGER) AS VARCHAR) || '-' ||
                  lpad(CAST(list_position(['GEN','FEB','MAR','APR','MAG','GIU','LUG','AGO','SET','OTT','NOV','DIC'], split_part(plan.f['ultima_data_subentro'], '-', 2)) AS VARCHAR), 2, '0')
                  || '-' || lpad(split_part(plan.f['ultima_data_subentro'], '-', 1), 2, '0'), '%Y-%m-%d')::DATE END) AS stima_ultima_data_subentro,
           coalesce(
        CASE WHEN regexp_full_match(plan.f['data_subentro_preferita'], '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(plan.f['data_subentro_preferita'], '%d/%m/%Y')::DATE END,
        CASE WHEN regexp_full_match(plan.f['data_subentro_preferita'], '\d{1,2}-[A-Z]{3}-\d{2}') AND list_position(['GEN','FEB','MAR','APR','MAG','GIU','LUG','AGO','SET','OTT','NOV','DIC'], split_part(plan.f['data_subentro_preferita'], '-', 2)) > 0
             THEN try_strptime(CAST(2000 + CAST(split_part(plan.f['data_subentro_preferita'], '-', 3) AS INTEGER) AS VARCHAR) || '-' ||
                  lpad(CAST(list_position(['GEN','FEB','MAR','APR','MAG','GIU','LUG','AGO','SET','OTT','NOV','DIC'], split_part(plan.f['data_subentro_preferita'], '-', 2)) AS VARCHAR), 2, '0')
                  || '-' || lpad(split_part(plan.f['data_subentro_preferita'], '-', 1), 2, '0'), '%Y-%m-%d')::DATE END) AS stima_data_subentro_preferita,
           CAST(coalesce(CASE WHEN plan.f['popolazione'] IS NULL OR trim(plan.f['popolazione']) = '' THEN 0 ELSE TRY_CAST(trim(plan.f['popolazione']) AS BIGINT) END, 0) AS BIGINT) AS stima_abitanti
    FROM ids LEFT JOIN mig USING (code) LEFT JOIN pre USING (code) LEFT JOIN plan USING (code)
), cache AS (
    SELECT k AS key, arg_max(struct_pack(lat := lat, lon := lon), record_pos) AS pt FROM (
        SELECT record_pos, fields['key'] AS k, CASE WHEN fields['lat'] IS NULL OR trim(fields['lat']) = '' THEN NULL ELSE TRY_CAST(trim(fields['lat']) AS DOUBLE) END AS lat, CASE WHEN fields['lon'] IS NULL OR trim(fields['lon']) = '' THEN NULL ELSE TRY_CAST(trim(fields['lon']) AS DOUBLE) END AS lon
        FROM migration_records WHERE feed = 'geocode_cache')
    WHERE k IS NOT NULL AND lat <> 0 AND lon <> 0 GROUP BY k
), gaz AS (
    SELECT fields['address'] AS address, arg_max(struct_pack(lat := CASE WHEN fields['lat'] IS NULL OR trim(fields['lat']) = '' THEN NULL ELSE TRY_CAST(trim(fields['lat']) AS DOUBLE) END, lon := CASE WHEN fields['lon'] IS NULL OR trim(fields['lon']) = '' THEN NULL ELSE TRY_CAST(trim(fields['lon']) AS DOUBLE) END), record_pos) AS pt
    FROM migration_records WHERE feed = 'gazetteer' AND fields['address'] IS NOT NULL GROUP BY fields['address']
), needed AS (
    SELECT key, arg_min(struct_pack(nome := nome, provincia := provincia, regione := regione), codice_istat) AS p FROM (
        SELECT *, concat_ws('_', nome, provincia, regione) AS key FROM state
        WHERE in_subentro AND NOT (lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0))
    GROUP BY key
), missing AS (SELECT key, p.nome AS nome, p.provincia AS provincia, p.regione AS regione FROM needed WHERE key NOT IN (SELECT key FROM cache)),
forms AS (
    SELECT key, 1 AS pos, concat_ws(' ', nome, provincia, regione) AS address FROM missing
    UNION ALL SELECT key, 2, concat_ws(' ', nome, provincia) FROM missing
    UNION ALL SELECT key, 3, concat_ws(' ', nome, 'Italy') FROM missing
    UNION ALL SELECT key, 4, nome FROM missing
), found AS (SELECT key, arg_min(gaz.pt, pos) AS pt FROM forms JOIN gaz USING (address) GROUP BY key)
SELECT key, pt.lat AS lat, pt.lon AS lon, 'cache' AS source FROM cache
UNION ALL
SELECT missing.key, coalesce(found.pt.lat, CASE WHEN found.key IS NULL THEN 41.894802 END),
       coalesce(found.pt.lon, CASE WHEN found.key IS NULL THEN 12.485338 END),
       CASE WHEN found.key IS NOT NULL THEN 'gazetteer' ELSE 'default' END
FROM missing LEFT JOIN found USING (key)
