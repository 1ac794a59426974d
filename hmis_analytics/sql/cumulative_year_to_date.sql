pts AS (
    SELECT country_name, health_area, year_month, sum(typed_value) AS month_total
    FROM fact WHERE typed_value IS NOT NULL AND year_month IS NOT NULL
    GROUP BY ALL
)
SELECT country_name, health_area, year_month, month_total,
       sum(month_total) OVER (PARTITION BY country_name, health_area, substr(year_month, 1, 4) ORDER BY year_month
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_total
FROM pts
