SELECT orgUnit_uid, min(strftime(period_start, '%Y-%m')) AS first_month, max(strftime(period_start, '%Y-%m')) AS last_month,
       count(DISTINCT strftime(period_start, '%Y-%m')) AS months_reported, count(*) AS rows
FROM valid_parsed WHERE period_start IS NOT NULL GROUP BY ALL
