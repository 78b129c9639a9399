SELECT record_pos, feed, fields['CODICEISTAT'] AS "CODICEISTAT", fields['DENOMINAZIONE'] AS "DENOMINAZIONE",
       CASE WHEN fields['NUMEROANOMALIE'] IS NULL OR trim(fields['NUMEROANOMALIE']) = '' THEN 0 ELSE TRY_CAST(trim(fields['NUMEROANOMALIE']) AS BIGINT) END AS "NUMEROANOMALIE", CASE WHEN fields['NUMEROABITANTIISTAT'] IS NULL OR trim(fields['NUMEROABITANTIISTAT']) = '' THEN 0 ELSE TRY_CAST(trim(fields['NUMEROABITANTIISTAT']) AS BIGINT) END AS "NUMEROABITANTIISTAT",
       CASE WHEN fields['NUMEROSCHEDESOGGETTOINVIATE'] IS NULL OR trim(fields['NUMEROSCHEDESOGGETTOINVIATE']) = '' THEN 0 ELSE TRY_CAST(trim(fields['NUMEROSCHEDESOGGETTOINVIATE']) AS BIGINT) END AS "NUMEROSCHEDESOGGETTOINVIATE",
       CASE WHEN feed = 'anomalies_a' THEN CASE WHEN fields['NUMEROANOMALIE'] IS NULL OR trim(fields['NUMEROANOMALIE']) = '' THEN 0 ELSE TRY_CAST(trim(fields['NUMEROANOMALIE']) AS BIGINT) END END AS "NUMNEROANOMALIE"
FROM migration_records WHERE feed IN ('anomalies_a', 'anomalies_b')
