b AS (
    SELECT *, CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 5, 2) AS INTEGER) AS m
    FROM by_country WHERE regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')
)
SELECT country_name, period, avg_completeness_percent,
       avg(avg_completeness_percent) OVER (PARTITION BY country_name ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m_completeness
FROM b
