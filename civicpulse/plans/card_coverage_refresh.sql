SELECT 'card_municipalities' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
SELECT codice_istat, comune, provincia, regione, stato_comune, popolazione,
       CASE WHEN installazione_prevista_dal IS NULL OR installazione_prevista_dal = '' THEN DATE '1900-01-01'
         WHEN regexp_full_match(installazione_prevista_dal, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(installazione_prevista_dal, '%d/%m/%Y')::DATE END AS installazione_prevista_dal,
       CASE WHEN installazione_prevista_al IS NULL OR installazione_prevista_al = '' THEN DATE '1900-01-01'
         WHEN regexp_full_match(installazione_prevista_al, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(installazione_prevista_al, '%d/%m/%Y')::DATE END AS installazione_prevista_al,
       CASE WHEN data_prima_installazione IS NULL OR data_prima_installazione = '' THEN DATE '1900-01-01'
         WHEN regexp_full_match(data_prima_installazione, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(data_prima_installazione, '%d/%m/%Y')::DATE END AS data_prima_installazione,
       CASE WHEN data_ultima_installazione IS NULL OR data_ultima_installazione = '' THEN DATE '1900-01-01'
         WHEN regexp_full_match(data_ultima_installazione, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(data_ultima_installazione, '%d/%m/%Y')::DATE END AS data_ultima_installazione,
       CASE WHEN data_prima_attivazione_smart_card_operatore IS NULL OR data_prima_attivazione_smart_card_operatore = '' THEN DATE '1900-01-01'
         WHEN regexp_full_match(data_prima_attivazione_smart_card_operatore, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(data_prima_attivazione_smart_card_operatore, '%d/%m/%Y')::DATE END AS data_prima_attivazione_smart_card_operatore,
       CASE WHEN data_prima_emissione IS NULL OR data_prima_emissione = '' THEN DATE '1900-01-01'
         WHEN regexp_full_match(data_prima_emissione, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(data_prima_emissione, '%d/%m/%Y')::DATE END AS data_prima_emissione,
       coalesce(minuti_impiegati_per_emissione, 0) AS minuti_impiegati_per_emissione,
       coalesce(totale_cie_in_spedizione, 0) AS totale_cie_in_spedizione,
       coalesce(totale_cie_emesse_ultimi_3_mesi, 0) AS totale_cie_emesse_ultimi_3_mesi,
       coalesce(totale_cie_emesse, 0) AS totale_cie_emesse,
       coalesce(smart_card_operatore_attivate, 0) AS smart_card_operatore_attivate,
       coalesce(totale_cittadini_registrati_in_agendacie, 0) AS totale_cittadini_registrati_in_agendacie,
       coalesce(percentuale_cie_emesse_ultimi_3_mesi, 0) AS percentuale_cie_emesse_ultimi_3_mesi
FROM card_rollout
)
UNION ALL
SELECT 'card_coverage_regions' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
WITH per AS (
    SELECT regione AS "Regione", coalesce(sum(popolazione), 0) AS p,
           coalesce(sum(CASE WHEN stato_comune = 'Installato' THEN popolazione END), 0) AS r,
           coalesce(sum(coalesce(totale_cie_emesse, 0)), 0) AS c
    FROM card_rollout WHERE regione IS NOT NULL GROUP BY regione HAVING count_if(coalesce(stato_comune = 'Installato', FALSE)) > 0
)
SELECT "Regione", CAST(p AS BIGINT) AS "Popolazione", CAST(r AS BIGINT) AS "Raggiunta", CAST(c AS BIGINT) AS "CIE",
       round_even(CAST(r AS DOUBLE) / CAST(nullif(p, 0) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS "%Raggiunta", 100.0 - round_even(CAST(r AS DOUBLE) / CAST(nullif(p, 0) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS "%Non Raggiunta",
       round_even(CAST(c AS DOUBLE) / CAST(nullif(p, 0) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS "%CIE", 100.0 - round_even(CAST(c AS DOUBLE) / CAST(nullif(p, 0) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS "%NoCIE",
       round_even(CAST(c AS DOUBLE) / CAST(nullif(r, 0) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS "%CIE Pop raggiunta", 100.0 - round_even(CAST(c AS DOUBLE) / CAST(nullif(r, 0) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS "%CIE Pop non raggiunta"
FROM per
)
UNION ALL
SELECT 'card_coverage_national' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (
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
)
