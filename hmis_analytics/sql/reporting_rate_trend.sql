rep AS (SELECT country_name, period, count(DISTINCT orgUnit_uid) AS reported_facilities FROM fact GROUP BY ALL),
exp AS (SELECT country_name, count(DISTINCT orgUnit_uid) AS expected_facilities FROM fact WHERE facility_level = 4 GROUP BY ALL),
rate AS (
    SELECT r.country_name, r.period,
           CASE WHEN e.expected_facilities <> 0 THEN
               CAST(round(CAST(CAST(r.reported_facilities / e.expected_facilities * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE)
           END AS reporting_rate_percent,
           CAST(substr(r.period, 1, 4) AS INTEGER) * 12 + CAST(substr(r.period, 5, 2) AS INTEGER) AS m
    FROM rep r LEFT JOIN exp e ON r.country_name = e.country_name
    WHERE regexp_full_match(r.period, '[0-9]{4}(0[1-9]|1[0-2])')
)
SELECT country_name, period, reporting_rate_percent,
       avg(reporting_rate_percent) OVER (PARTITION BY country_name ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m_rate
FROM rate
