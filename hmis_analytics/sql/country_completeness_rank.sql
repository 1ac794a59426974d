SELECT country_name, period, avg_completeness_percent,
       CAST(rank() OVER (PARTITION BY period ORDER BY avg_completeness_percent DESC) AS INTEGER) AS rank
FROM by_country WHERE country_name IS NOT NULL AND avg_completeness_percent IS NOT NULL
