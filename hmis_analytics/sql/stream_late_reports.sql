SELECT country_name, strftime(period_start, '%Y-%m') AS year_month, count(*) AS rows,
       count(*) FILTER (WHERE is_late_reported) AS late_rows
FROM flagged GROUP BY ALL
