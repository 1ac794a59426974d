history AS (
    SELECT health_area, year_month,
           CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS m,
           CAST(substr(known_month, 1, 4) AS INTEGER) * 12 + CAST(substr(known_month, 6, 2) AS INTEGER) AS k,
           coalesce(CAST(CAST(total_service_volume AS VARCHAR) AS DECIMAL(24, 6)), 0) AS volume
    FROM (job:restatement_history)
),
ages AS (
    SELECT health_area, year_month, m, l, unnest(range(l - m + 1)) AS age
    FROM (SELECT DISTINCT health_area, year_month, m FROM history WHERE year_month IS NOT NULL), (SELECT max(k) AS l FROM history)
    WHERE m <= l
),
figures AS (
    SELECT a.*, coalesce(arg_max(h.volume, h.k), 0) AS figure
    FROM ages a LEFT JOIN history h ON h.health_area IS NOT DISTINCT FROM a.health_area AND h.m = a.m AND h.k <= a.m + a.age
    GROUP BY ALL
),
growth AS (
    SELECT f.health_area, f.age,
           CASE WHEN sum(f.figure) = 0 THEN 1 ELSE CAST(sum(n.figure) AS DOUBLE) / CAST(sum(f.figure) AS DOUBLE) END AS g
    FROM figures f JOIN figures n ON n.health_area IS NOT DISTINCT FROM f.health_area AND n.m = f.m AND n.age = f.age + 1
    GROUP BY f.health_area, f.age
)
SELECT f.health_area, f.year_month, CAST(f.figure AS DOUBLE) AS known_volume,
       CAST(f.figure AS DOUBLE) * coalesce(product(g.g), 1) AS expected_final_volume
FROM figures f LEFT JOIN growth g ON g.health_area IS NOT DISTINCT FROM f.health_area AND g.age >= f.age
WHERE f.m + f.age = f.l
GROUP BY f.health_area, f.year_month, f.figure
