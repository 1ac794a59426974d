arrivals AS (
    SELECT f.dataSet_uid, v.orgUnit_uid, v.period_start AS month, CAST(min(x.received_at) AS DATE) AS arrived_on
    FROM valid_lagged v
    JOIN form_elements f ON f.dataElement_uid = v.dataElement_uid
    JOIN assigned a ON a.dataSet_uid = f.dataSet_uid AND a.orgUnit_uid = v.orgUnit_uid
    JOIN value_exports x ON x.export_id = v.export_id
    WHERE v.period_start IS NOT NULL
    GROUP BY ALL
),
timed AS (
    SELECT f.dataSet_uid, f.program_uid, strftime(month, '%Y-%m') AS year_month,
           count(*) AS facility_months,
           count(*) FILTER (date_diff('day', last_day(month), arrived_on) <= f.timelyDays) AS timely
    FROM arrivals r JOIN forms f ON f.dataSet_uid = r.dataSet_uid WHERE f.timelyDays IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(round(CAST(CAST(timely / facility_months * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS timely_percent FROM timed
