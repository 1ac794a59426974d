volumes AS (
    SELECT country_name, dataElement_uid, filled_total AS actual, CAST(CAST(filled_total AS VARCHAR) AS DECIMAL(24, 6)) AS total,
           CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) - 1 AS m
    FROM (job:filled_service_volumes)
),
months AS (
    SELECT * FROM volumes
    UNION ALL
    SELECT country_name, dataElement_uid, NULL, NULL, max(m) + ahead
    FROM volumes, (SELECT unnest([1, 2, 3]) AS ahead)
    GROUP BY country_name, dataElement_uid, ahead HAVING count(*) >= 12
),
guesses AS (
    SELECT *, count(actual) OVER past AS earlier,
           last_value(total IGNORE NULLS) OVER past AS last_total,
           CAST(sum(total) OVER quarter / count(total) OVER quarter AS DECIMAL(38, 10)) AS quarter_mean,
           CAST(sum(total) OVER year / count(total) OVER year AS DECIMAL(38, 10)) AS year_mean,
           coalesce(max(total) OVER year_ago, last_value(total IGNORE NULLS) OVER past) AS year_ago
    FROM months
    WINDOW past AS (PARTITION BY country_name, dataElement_uid ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           quarter AS (PARTITION BY country_name, dataElement_uid ORDER BY m ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           year AS (PARTITION BY country_name, dataElement_uid ORDER BY m ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
           year_ago AS (PARTITION BY country_name, dataElement_uid ORDER BY m RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)
),
missed AS (
    SELECT *, CAST(sum(abs(last_total - total)) OVER year AS DECIMAL(38, 10)) AS e1, sum(abs(quarter_mean - total)) OVER year AS e2,
           sum(abs(year_mean - total)) OVER year AS e3, CAST(sum(abs(year_ago - total)) OVER year AS DECIMAL(38, 10)) AS e4
    FROM guesses
    WINDOW year AS (PARTITION BY country_name, dataElement_uid ORDER BY m ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT country_name, dataElement_uid, printf('%04d-%02d', m // 12, m % 12 + 1) AS year_month, actual,
       CAST(CASE least(e1, e2, e3, e4) WHEN e1 THEN last_total WHEN e2 THEN quarter_mean WHEN e3 THEN year_mean ELSE year_ago END AS DOUBLE) AS forecast
FROM missed WHERE earlier >= 12
