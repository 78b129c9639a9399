WITH per AS (
    SELECT regione AS "Regione", provincia AS "Provincia", count(*) AS municipalities,
           count_if(coalesce(stato_comune = 'Installato', FALSE)) AS installed,
           coalesce(sum(popolazione), 0) AS "Popolazione",
           coalesce(sum(CASE WHEN stato_comune = 'Installato' THEN popolazione END), 0) AS "Raggiunta",
           coalesce(sum(totale_cie_emesse), 0) AS "CIE"
    FROM card_rollout GROUP BY ALL
)
SELECT "Regione", "Provincia", CAST(municipalities AS BIGINT) AS municipalities, CAST(installed AS BIGINT) AS installed,
       CAST("Popolazione" AS BIGINT) AS "Popolazione", CAST("Raggiunta" AS BIGINT) AS "Raggiunta", CAST("CIE" AS BIGINT) AS "CIE",
       round_even(CAST("Raggiunta" AS DOUBLE) / CAST(nullif("Popolazione", 0) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS pct_reached
FROM per
