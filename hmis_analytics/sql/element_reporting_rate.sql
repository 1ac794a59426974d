rep AS (
    SELECT country_name, dataElement_uid, period, count(DISTINCT orgUnit_uid) AS reporting_units
    FROM fact WHERE typed_value IS NOT NULL GROUP BY ALL
),
exp AS (SELECT country_name, count(DISTINCT orgUnit_uid) AS expected_facilities FROM fact WHERE facility_level = 4 GROUP BY ALL)
SELECT r.country_name, r.dataElement_uid, r.period, r.reporting_units, e.expected_facilities,
       CASE WHEN e.expected_facilities <> 0 THEN
           CAST(round(CAST(CAST(r.reporting_units / e.expected_facilities * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE)
       END AS element_rate_percent
FROM rep r LEFT JOIN exp e ON r.country_name = e.country_name
