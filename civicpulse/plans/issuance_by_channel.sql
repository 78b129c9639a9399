WITH g AS (
    SELECT MODALITA_RILASCIO AS code, coalesce(sum(ID_RILASCIATE), 0) AS s FROM identity_requests WHERE MODALITA_RILASCIO IS NOT NULL GROUP BY MODALITA_RILASCIO
), t AS (SELECT sum(total) AS target FROM identity_weekly WHERE feed = 'overall'),
d AS (SELECT sum(ID_RILASCIATE) AS denom FROM identity_requests),
sc AS (SELECT code, CAST(s * target AS DOUBLE) / CAST(nullif(denom, 0) AS DOUBLE) AS share, target FROM g, t, d)
SELECT code AS MODALITA_RILASCIO, CASE code WHEN 1 THEN 'Online cie' WHEN 2 THEN 'Online webcam' WHEN 3 THEN 'Offline' END AS Modalita_rilascio,
       CASE WHEN code = (SELECT max(code) FROM sc) THEN share + greatest(target - (SELECT sum(share) FROM sc), 0.0) ELSE share END AS totale
FROM sc
