z AS (
    SELECT health_area, orgUnit_uid, facility_name, count(*) FILTER (WHERE typed_value = 0) AS zero_periods
    FROM fact GROUP BY ALL
)
SELECT * FROM (
    SELECT z.*, CAST(rank() OVER (PARTITION BY health_area ORDER BY zero_periods DESC) AS INTEGER) AS r FROM z
) WHERE r <= 5
