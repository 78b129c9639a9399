WITH per AS (
    SELECT coalesce(sum(popolazione), 0) AS p,
           coalesce(sum(CASE WHEN stato_comune = 'Installato' THEN popolazione END), 0) AS r,
           coalesce(sum(coalesce(totale_cie_emesse, 0)), 0) AS c
    FROM card_rollout WHERE regione IS NOT NULL GROUP BY regione HAVING count_if(coalesce(stato_comune = 'Installato', FALSE)) > 0
), tot AS (SELECT coalesce(sum(p), 0) AS p, coalesce(sum(r), 0) AS r, coalesce(sum(c), 0) AS c FROM per)
SELECT CAST(p AS BIGINT) AS "Popolazione", CAST(r AS BIGINT) AS "Raggiunta", CAST(c AS BIGINT) AS "CIE",
       round_even(CAST(r AS DOUBLE) / CAST(nullif(p, 0) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS "%Raggiunta", 100.0 - round_even(CAST(r AS DOUBLE) / CAST(nullif(p, 0) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS "%NonRaggiunta",
       round_even(CAST(c AS DOUBLE) / CAST(nullif(p, 0) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS "%CIE", 100.0 - round_even(CAST(c AS DOUBLE) / CAST(nullif(p, 0) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS "%NonCIE"
FROM tot
