pts AS (
    SELECT dataElement_uid, district_uid, year_month, sum(typed_value) AS total,
           CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS m
    FROM fact WHERE typed_value IS NOT NULL AND district_uid IS NOT NULL AND year_month IS NOT NULL
    GROUP BY ALL
),
w AS (
    SELECT *, max(total) OVER (PARTITION BY dataElement_uid, district_uid ORDER BY m RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS prev_total
    FROM pts
)
SELECT dataElement_uid, district_uid, year_month, total, prev_total,
       CASE WHEN prev_total <> 0 THEN (total - prev_total) / prev_total * 100 END AS mom_pct
FROM w
