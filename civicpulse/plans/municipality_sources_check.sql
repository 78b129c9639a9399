WITH records AS (
    SELECT record_pos, CASE feed WHEN 'migrated' THEN 0 WHEN 'premigration' THEN 1 ELSE 2 END AS prio,
           coalesce(fields['CODICEISTAT'], fields['codice_istat']) AS codice_istat,
           CASE WHEN feed = 'plan' THEN fields['nome_comune'] ELSE fields['DENOMINAZIONE'] END AS nome,
           CASE WHEN feed = 'plan' THEN fields['provincia'] ELSE fields['PROVINCIA'] END AS provincia,
           CASE WHEN feed = 'plan' THEN fields['regione'] ELSE fields['REGIONE'] END AS regione
    FROM migration_records WHERE feed IN ('migrated', 'premigration', 'plan')
), states AS (
    SELECT DISTINCT ON (codice_istat) codice_istat, nome, provincia, regione, TRUE AS found
    FROM records WHERE codice_istat IS NOT NULL ORDER BY codice_istat, prio, record_pos
), cards AS (SELECT codice_istat, comune, provincia, regione FROM card_rollout WHERE codice_istat IS NOT NULL),
both_sides AS (
    SELECT codice_istat, c.comune AS cn, s.nome AS sn, c.provincia AS cp, s.provincia AS sp, c.regione AS cr, s.regione AS sr
    FROM cards c JOIN states s USING (codice_istat)
)
SELECT codice_istat, 'only_cards' AS rule, comune AS card_value, NULL AS migration_value FROM cards ANTI JOIN states USING (codice_istat)
UNION ALL SELECT codice_istat, 'only_migration', NULL, nome FROM states ANTI JOIN cards USING (codice_istat)
UNION ALL SELECT codice_istat, 'name', cn, sn FROM both_sides WHERE lower(trim(coalesce(cn, ''))) <> lower(trim(coalesce(sn, '')))
UNION ALL SELECT codice_istat, 'province', cp, sp FROM both_sides WHERE lower(trim(coalesce(cp, ''))) <> lower(trim(coalesce(sp, '')))
UNION ALL SELECT codice_istat, 'region', cr, sr FROM both_sides WHERE lower(trim(coalesce(cr, ''))) <> lower(trim(coalesce(sr, '')))
