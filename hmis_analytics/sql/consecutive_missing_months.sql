span AS (SELECT min(period_start) AS lo, max(period_start) AS hi FROM valid_parsed),
months AS (SELECT strftime(CAST(m AS DATE), '%Y-%m') AS year_month FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) AS g(m)),
facilities AS (SELECT DISTINCT id AS orgUnit_uid FROM org_units WHERE level = 4),
reported AS (SELECT DISTINCT orgUnit_uid, strftime(period_start, '%Y-%m') AS year_month FROM valid_parsed WHERE period_start IS NOT NULL),
missing AS (
    SELECT f.orgUnit_uid, m.year_month,
           CAST(substr(m.year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(m.year_month, 6, 2) AS INTEGER) AS mi
    FROM facilities f CROSS JOIN months m
    WHERE NOT EXISTS (SELECT 1 FROM reported r WHERE r.orgUnit_uid = f.orgUnit_uid AND r.year_month = m.year_month)
),
runs AS (SELECT *, mi - row_number() OVER (PARTITION BY orgUnit_uid ORDER BY mi) AS grp FROM missing)
SELECT orgUnit_uid, min(year_month) AS first_month, max(year_month) AS last_month, CAST(count(*) AS INTEGER) AS months
FROM runs GROUP BY orgUnit_uid, grp HAVING count(*) >= 3
