-- chain input: restated_rows
SELECT known_month, health_area, year_month, count(*) AS rows,
       CASE WHEN count(typed_value) > 0
            THEN CAST(round(sum(CAST(CAST(typed_value AS VARCHAR) AS DECIMAL(24, 6))), 2) AS DOUBLE) END AS total_service_volume
FROM fact GROUP BY ALL
