SELECT lower(cod_amm) AS code, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT "Regione") + max(CASE WHEN "Regione" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS regions,
       arg_max("Regione", reg_pos) AS latest_region
FROM pa_registry WHERE cod_amm IS NOT NULL GROUP BY lower(cod_amm) HAVING count(*) >= 2
