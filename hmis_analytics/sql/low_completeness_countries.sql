SELECT country_name FROM by_country GROUP BY country_name
HAVING count(*) FILTER (WHERE avg_completeness_percent < 80) >= 3
