WITH r AS (
    SELECT *, coalesce(CASE WHEN installazione_prevista_dal IS NOT NULL AND installazione_prevista_dal <> '' AND (NOT regexp_full_match(installazione_prevista_dal, '\d{1,2}/\d{1,2}/\d{4}') OR try_strptime(installazione_prevista_dal, '%d/%m/%Y') IS NULL) THEN installazione_prevista_dal END, CASE WHEN installazione_prevista_al IS NOT NULL AND installazione_prevista_al <> '' AND (NOT regexp_full_match(installazione_prevista_al, '\d{1,2}/\d{1,2}/\d{4}') OR try_strptime(installazione_prevista_al, '%d/%m/%Y') IS NULL) THEN installazione_prevista_al END, CASE WHEN data_prima_installazione IS NOT NULL AND data_prima_installazione <> '' AND (NOT regexp_full_match(data_prima_installazione, '\d{1,2}/\d{1,2}/\d{4}') OR try_strptime(data_prima_installazione, '%d/%m/%Y') IS NULL) THEN data_prima_installazione END, CASE WHEN data_ultima_installazione IS NOT NULL AND data_ultima_installazione <> '' AND (NOT regexp_full_match(data_ultima_installazione, '\d{1,2}/\d{1,2}/\d{4}') OR try_strptime(data_ultima_installazione, '%d/%m/%Y') IS NULL) THEN data_ultima_installazione END, CASE WHEN data_prima_attivazione_smart_card_operatore IS NOT NULL AND data_prima_attivazione_smart_card_operatore <> '' AND (NOT regexp_full_match(data_prima_attivazione_smart_card_operatore, '\d{1,2}/\d{1,2}/\d{4}') OR try_strptime(data_prima_attivazione_smart_card_operatore, '%d/%m/%Y') IS NULL) THEN data_prima_attivazione_smart_card_operatore END, CASE WHEN data_prima_emissione IS NOT NULL AND data_prima_emissione <> '' AND (NOT regexp_full_match(data_prima_emissione, '\d{1,2}/\d{1,2}/\d{4}') OR try_strptime(data_prima_emissione, '%d/%m/%Y') IS NULL) THEN data_prima_emissione END) AS bad_date FROM card_rollout
)
SELECT codice_istat, 'code' AS rule, codice_istat AS value FROM r WHERE NOT coalesce(regexp_full_match(codice_istat, '[0-9]+'), FALSE)
UNION ALL SELECT codice_istat, 'region', regione FROM r WHERE regione IS NULL OR trim(regione) = ''
UNION ALL SELECT codice_istat, 'population', CAST(popolazione AS VARCHAR) FROM r WHERE popolazione IS NULL OR popolazione = 0
UNION ALL SELECT codice_istat, 'state', stato_comune FROM r
    WHERE stato_comune IS NULL OR (lower(trim(stato_comune)) = 'installato' AND stato_comune <> 'Installato')
UNION ALL SELECT codice_istat, 'date', bad_date FROM r WHERE bad_date IS NOT NULL
