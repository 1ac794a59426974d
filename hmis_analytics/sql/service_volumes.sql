SELECT health_area,
       CASE WHEN period_start IS NOT NULL THEN strftime(period_start, '%Y') || '-Q' || CAST(quarter(period_start) AS VARCHAR) END AS quarter,
       CAST(round(CAST(CAST(sum(typed_value) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS total_service_volume
FROM fact GROUP BY ALL
