pts AS (
    SELECT country_name, dataElement_uid, year_month, sum(typed_value) AS total,
           CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS m
    FROM fact WHERE typed_value IS NOT NULL AND year_month IS NOT NULL
    GROUP BY ALL
),
w AS (
    SELECT *, max(total) OVER (PARTITION BY country_name, dataElement_uid ORDER BY m RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS total_year_before
    FROM pts
)
SELECT country_name, dataElement_uid, year_month, total, total_year_before,
       CASE WHEN total_year_before <> 0 THEN (total - total_year_before) / total_year_before * 100 END AS yoy_pct
FROM w
