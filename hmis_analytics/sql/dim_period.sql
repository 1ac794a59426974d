SELECT period, period_start, last_day(period_start) AS period_end,
       strftime(period_start, '%Y') AS "year", strftime(period_start, '%m') AS "month",
       strftime(period_start, '%Y-%m') AS year_month,
       CASE WHEN period_start IS NOT NULL THEN strftime(period_start, '%Y') || '-Q' || CAST(quarter(period_start) AS VARCHAR) END AS quarter
FROM (SELECT DISTINCT period, period_start FROM valid_parsed)
