SELECT health_area, orgUnit_uid, facility_name, count(*) FILTER (WHERE typed_value = 0) AS zero_periods
FROM fact GROUP BY ALL
