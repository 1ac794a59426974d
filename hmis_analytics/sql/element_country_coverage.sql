k AS (SELECT dataElement_uid, coalesce(country_name, 'unresolved') AS country FROM fact),
pairs AS (SELECT DISTINCT dataElement_uid, country FROM k)
SELECT e.dataElement_uid, c.country,
       CAST(CASE WHEN p.country IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS covered
FROM (SELECT DISTINCT dataElement_uid FROM k) e
CROSS JOIN (SELECT DISTINCT country FROM k) c
LEFT JOIN pairs p ON p.dataElement_uid = e.dataElement_uid AND p.country = c.country
