SELECT country_name, strftime(period_start, '%Y-%m') AS year_month, count(*) AS rows,
       count(*) FILTER (WHERE is_late_reported) AS late_rows,
       CAST(round(CAST(CAST(count(*) FILTER (WHERE is_late_reported) / count(*) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS late_percent
FROM flagged GROUP BY ALL
