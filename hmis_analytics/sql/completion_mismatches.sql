with_values AS (
    SELECT DISTINCT f.dataSet_uid, v.orgUnit_uid, v.period_start AS month
    FROM valid_lagged v JOIN form_elements f ON f.dataElement_uid = v.dataElement_uid
    WHERE v.period_start IS NOT NULL AND NOT v.is_missing_value
),
sides AS (
    SELECT coalesce(w.dataSet_uid, c.dataSet_uid) AS dataSet_uid, coalesce(w.orgUnit_uid, c.orgUnit_uid) AS orgUnit_uid,
           coalesce(w.month, c.month) AS month, CASE WHEN c.month IS NULL THEN 'not_completed' ELSE 'no_values' END AS problem
    FROM with_values w
    FULL JOIN (SELECT DISTINCT dataSet_uid, orgUnit_uid, month FROM completions) c
      ON c.dataSet_uid = w.dataSet_uid AND c.orgUnit_uid = w.orgUnit_uid AND c.month = w.month
    WHERE c.month IS NULL OR w.month IS NULL
)
SELECT s.dataSet_uid, s.orgUnit_uid, strftime(s.month, '%Y-%m') AS year_month, s.problem
FROM sides s JOIN assigned a ON a.dataSet_uid = s.dataSet_uid AND a.orgUnit_uid = s.orgUnit_uid
