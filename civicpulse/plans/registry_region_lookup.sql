WITH lookup AS (
    SELECT lower(cod_amm) AS code, arg_max("Regione", reg_pos) AS regione, count(*) AS registry_rows
    FROM pa_registry WHERE cod_amm IS NOT NULL GROUP BY lower(cod_amm)
), regs AS (SELECT * FROM lookup WHERE regione IS NOT NULL AND regione <> '')
SELECT code, regione, CAST(registry_rows AS BIGINT) AS registry_rows FROM regs
