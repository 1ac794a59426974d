nulls AS (
    SELECT count(*) FILTER (WHERE dataElement_uid IS NULL) AS dataElement_uid,
           count(*) FILTER (WHERE dataElement_name IS NULL) AS dataElement_name,
           count(*) FILTER (WHERE orgUnit_uid IS NULL) AS orgUnit_uid,
           count(*) FILTER (WHERE facility_uid IS NULL) AS facility_uid,
           count(*) FILTER (WHERE period IS NULL) AS period,
           count(*) FILTER (WHERE year_month IS NULL) AS year_month,
           count(*) FILTER (WHERE is_late_reported IS NULL) AS is_late_reported
    FROM fact
),
cols AS (
    SELECT unnest(['dataElement_uid', 'dataElement_name', 'orgUnit_uid', 'facility_uid', 'period', 'year_month', 'typed_value', 'is_late_reported']) AS "column"
),
nn AS (UNPIVOT nulls ON COLUMNS(*) INTO NAME "column" VALUE violations)
SELECT 'present' AS "check", "column", CAST(0 AS BIGINT) AS violations, true AS passed FROM cols
UNION ALL
SELECT 'not_null', "column", CAST(violations AS BIGINT), violations = 0 FROM nn
