pts AS (
    SELECT orgUnit_uid, dataElement_uid, year_month, sum(typed_value) AS total,
           CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS m
    FROM fact WHERE typed_value IS NOT NULL AND year_month IS NOT NULL
    GROUP BY ALL
),
h AS (
    SELECT *,
           count(total) OVER w AS hist_points,
           avg(total) OVER w AS hist_mean,
           stddev_samp(total) OVER w AS hist_sd
    FROM pts
    WINDOW w AS (PARTITION BY orgUnit_uid, dataElement_uid ORDER BY m RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT orgUnit_uid, dataElement_uid, year_month, total, hist_points, hist_mean, hist_sd,
       coalesce(hist_points >= 6 AND hist_sd > 0 AND abs(total - hist_mean) > 3 * hist_sd, false) AS is_anomaly
FROM h
