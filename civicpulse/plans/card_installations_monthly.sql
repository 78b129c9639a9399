WITH m AS (SELECT codice_istat, comune, provincia, regione, stato_comune, popolazione,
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
), per AS (
    SELECT regione, CAST(date_trunc('month', data_prima_installazione) AS DATE) AS month, count(*) AS installed,
           coalesce(sum(popolazione), 0) AS population
    FROM m WHERE stato_comune = 'Installato' AND data_prima_installazione IS NOT NULL
      AND data_prima_installazione <> DATE '1900-01-01'
    GROUP BY ALL
)
SELECT regione, month, CAST(installed AS BIGINT) AS installed, CAST(population AS BIGINT) AS population,
       CAST(sum(installed) OVER (PARTITION BY regione ORDER BY month) AS BIGINT) AS cumulative_installed
FROM per
