WITH g AS (
    SELECT FASCIA_ETA AS code, coalesce(sum(ID_RILASCIATE), 0) AS s FROM identity_requests WHERE FASCIA_ETA IS NOT NULL GROUP BY FASCIA_ETA
), t AS (SELECT sum(total) AS target FROM identity_weekly WHERE feed = 'overall'),
d AS (SELECT sum(ID_RILASCIATE) AS denom FROM identity_requests),
sc AS (SELECT code, CAST(s * target AS DOUBLE) / CAST(nullif(denom, 0) AS DOUBLE) AS share, target FROM g, t, d)
SELECT code AS FASCIA_ETA, CASE code WHEN 1 THEN '18-24' WHEN 2 THEN '24-34' WHEN 3 THEN '35-44' WHEN 4 THEN '45-54' WHEN 5 THEN '55-64' WHEN 6 THEN '65-74' WHEN 7 THEN '>75' WHEN 8 THEN 'Sconosciuta' WHEN 9 THEN '18-24' END AS Fascia_eta,
       CASE WHEN code = (SELECT max(code) FROM sc) THEN share + greatest(target - (SELECT sum(share) FROM sc), 0.0) ELSE share END AS totale
FROM sc
