pts AS (
    SELECT orgUnit_uid, dataElement_uid, year_month, sum(typed_value) AS total,
           CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS m
    FROM fact WHERE typed_value IS NOT NULL AND year_month IS NOT NULL
    GROUP BY ALL
)
SELECT orgUnit_uid, dataElement_uid, year_month, total,
       avg(total) OVER (PARTITION BY orgUnit_uid, dataElement_uid ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m_avg
FROM pts
