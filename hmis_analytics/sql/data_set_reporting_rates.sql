placed AS (
    SELECT a.*, string_split(o.orgUnit_path, '/')[4] AS district_uid FROM assigned a LEFT JOIN orgs o ON o.orgUnit_uid = a.orgUnit_uid
),
first_dates AS (
    SELECT dataSet_uid, orgUnit_uid, month, min(completed_on) AS completed_on FROM completions GROUP BY ALL
),
counted AS (
    SELECT p.dataSet_uid, p.district_uid, strftime(m.month, '%Y-%m') AS year_month,
           count(*) AS expected_reports,
           count(c.month) AS completed_reports,
           count(*) FILTER (date_diff('day', last_day(c.month), c.completed_on) <= f.timelyDays) AS timely_reports
    FROM placed p
    CROSS JOIN (SELECT DISTINCT month FROM completions) m
    JOIN forms f ON f.dataSet_uid = p.dataSet_uid
    LEFT JOIN first_dates c ON c.dataSet_uid = p.dataSet_uid AND c.orgUnit_uid = p.orgUnit_uid AND c.month = m.month
    GROUP BY ALL
)
SELECT *, CAST(round(CAST(CAST(completed_reports / expected_reports * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS completeness_percent,
       CAST(round(CAST(CAST(timely_reports / expected_reports * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS timeliness_percent
FROM counted
