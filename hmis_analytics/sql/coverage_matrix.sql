k AS (SELECT DISTINCT dataElement_uid, coalesce(country_name, 'unresolved') AS country FROM fact)
SELECT * FROM (PIVOT k ON country USING count(*) GROUP BY dataElement_uid)
