exp_el AS (SELECT DISTINCT country, dataElement_uid FROM bridge WHERE dataElement_uid IS NOT NULL),
months AS (SELECT DISTINCT country_name AS country, year_month FROM fact WHERE country_name IS NOT NULL AND year_month IS NOT NULL),
reported AS (SELECT DISTINCT country_name AS country, year_month, dataElement_uid FROM fact WHERE typed_value IS NOT NULL AND country_name IS NOT NULL)
SELECT m.country, m.year_month, e.dataElement_uid
FROM months m JOIN exp_el e ON e.country = m.country
WHERE NOT EXISTS (SELECT 1 FROM reported r WHERE r.country = m.country AND r.year_month IS NOT DISTINCT FROM m.year_month AND r.dataElement_uid = e.dataElement_uid)
