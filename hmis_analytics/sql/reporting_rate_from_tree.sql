countries AS (SELECT DISTINCT id, name FROM org_units WHERE level = 1),
exp AS (
    SELECT c.name AS country_name, count(DISTINCT f.id) AS expected_facilities
    FROM (SELECT DISTINCT id, string_split(path, '/')[2] AS cid FROM org_units WHERE level = 4) f
    JOIN countries c ON c.id = f.cid
    GROUP BY 1
),
rep AS (SELECT country_name, period, count(DISTINCT orgUnit_uid) AS reported_facilities FROM fact WHERE orgUnit_level = 4 GROUP BY ALL)
SELECT r.country_name, r.period, r.reported_facilities, e.expected_facilities,
       CASE WHEN e.expected_facilities <> 0 THEN
           CAST(round(CAST(CAST(r.reported_facilities / e.expected_facilities * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE)
       END AS reporting_rate_percent
FROM rep r LEFT JOIN exp e ON r.country_name = e.country_name
