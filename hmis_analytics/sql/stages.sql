WITH RECURSIVE
records AS (
    SELECT export_id,
           dataElement AS dataElement_uid,
           period,
           orgUnit AS orgUnit_uid,
           categoryOptionCombo AS categoryOptionCombo_uid,
           attributeOptionCombo AS attributeOptionCombo_uid,
           "value" AS raw_value,
           storedBy, created, lastUpdated, "comment",
           CASE lower(followup) WHEN 'true' THEN true WHEN 'false' THEN false END AS followup
    FROM data_values
),
valid AS (
    SELECT * FROM records
    WHERE dataElement_uid IS NOT NULL AND period IS NOT NULL AND orgUnit_uid IS NOT NULL
),
quarantine AS (
    SELECT * FROM records
    WHERE dataElement_uid IS NULL OR period IS NULL OR orgUnit_uid IS NULL
),
delivery AS (
    SELECT export_id, dataElement AS dataElement_uid, period, orgUnit AS orgUnit_uid,
           categoryOptionCombo AS categoryOptionCombo_uid, attributeOptionCombo AS attributeOptionCombo_uid,
           "value" AS raw_value, storedBy, created, lastUpdated, "comment",
           CASE lower(followup) WHEN 'true' THEN true WHEN 'false' THEN false END AS followup
    FROM value_updates
    WHERE dataElement IS NOT NULL AND period IS NOT NULL AND orgUnit IS NOT NULL
),
valid_parsed AS (
    SELECT v.*,
           CASE WHEN regexp_full_match(substr(period, 1, 6), '[0-9]{4}(0[1-9]|1[0-2])')
                THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 5, 2) AS INTEGER), 1) END AS period_start,
           CASE WHEN regexp_full_match(lastUpdated, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(lastUpdated AS TIMESTAMP) END AS lastUpdated_ts
    FROM valid v
),
merged_parsed AS (
    SELECT m.*,
           CASE WHEN regexp_full_match(lastUpdated, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(lastUpdated AS TIMESTAMP) END AS lastUpdated_ts
    FROM (SELECT * FROM valid UNION ALL SELECT * FROM delivery) m
),
latest_meta AS (
    SELECT * FROM metadata_exports ORDER BY snapshot_id DESC LIMIT 1
),
element_entries AS (
    SELECT unnest(dataElements) AS e FROM latest_meta
),
elements AS (
    SELECT DISTINCT e.id AS dataElement_uid, e.name AS dataElement_name, e.valueType AS valueType
    FROM element_entries
),
combos AS (
    SELECT DISTINCT c.id AS categoryOptionCombo_uid, c.name AS categoryOptionCombo_name
    FROM (SELECT unnest(categoryOptionCombos) AS c FROM latest_meta)
),
orgs AS (
    SELECT DISTINCT id AS orgUnit_uid, name AS orgUnit_name, level AS orgUnit_level, path AS orgUnit_path
    FROM org_units
),
unit_names AS (
    SELECT DISTINCT id, name, level FROM org_units
),
chain_input AS (
    SELECT * FROM valid
),
resolved AS (
    SELECT v.*, e.dataElement_name, e.valueType, c.categoryOptionCombo_name,
           o.orgUnit_name, o.orgUnit_level, o.orgUnit_path
    FROM chain_input v
    LEFT JOIN elements e ON v.dataElement_uid = e.dataElement_uid
    LEFT JOIN combos c ON v.categoryOptionCombo_uid = c.categoryOptionCombo_uid
    LEFT JOIN orgs o ON v.orgUnit_uid = o.orgUnit_uid
),
typed AS (
    SELECT r.*,
           CAST(CASE
               WHEN valueType = 'BOOLEAN' THEN
                   CASE WHEN raw_value IN ('true', 'True', '1') THEN 1.0
                        WHEN raw_value IN ('false', 'False', '0') THEN 0.0 END
               WHEN valueType = 'INTEGER_ZERO_OR_POSITIVE' THEN
                   CASE WHEN regexp_full_match(raw_value, '[0-9]+') THEN TRY_CAST(raw_value AS INTEGER) END
               WHEN valueType IN ('NUMBER', 'PERCENTAGE') THEN
                   CASE WHEN regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(raw_value AS DOUBLE) END
           END AS DOUBLE) AS typed_value
    FROM resolved r
),
geo AS (
    SELECT t.*,
           string_split(orgUnit_path, '/')[2] AS country_uid,
           string_split(orgUnit_path, '/')[3] AS region_uid,
           string_split(orgUnit_path, '/')[4] AS district_uid,
           string_split(orgUnit_path, '/')[5] AS path_facility_uid
    FROM typed t
),
hier AS (
    SELECT g.* EXCLUDE (path_facility_uid),
           coalesce(g.path_facility_uid, g.orgUnit_uid) AS facility_uid,
           nc.name AS country_name,
           nr.name AS region_name,
           nd.name AS district_name,
           coalesce(nf.name, g.orgUnit_name) AS facility_name,
           coalesce(nf.level, g.orgUnit_level) AS facility_level
    FROM geo g
    LEFT JOIN (SELECT DISTINCT id, name FROM org_units) nc ON nc.id = g.country_uid
    LEFT JOIN (SELECT DISTINCT id, name FROM org_units) nr ON nr.id = g.region_uid
    LEFT JOIN (SELECT DISTINCT id, name FROM org_units) nd ON nd.id = g.district_uid
    LEFT JOIN unit_names nf ON nf.id = g.path_facility_uid
),
lagged AS (
    SELECT h.*,
           CASE WHEN regexp_full_match(substr(period, 1, 6), '[0-9]{4}(0[1-9]|1[0-2])')
                THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 5, 2) AS INTEGER), 1)
           END AS period_start,
           CASE WHEN regexp_full_match(lastUpdated, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(lastUpdated AS TIMESTAMP)
           END AS lastUpdated_ts
    FROM hier h
),
flagged AS (
    SELECT l.*,
           last_day(period_start) AS period_end,
           CAST(lastUpdated_ts AS DATE) AS lastUpdated_date,
           CAST(date_diff('day', last_day(period_start), CAST(lastUpdated_ts AS DATE)) AS INTEGER) AS days_since_period_end,
           coalesce(date_diff('day', last_day(period_start), CAST(lastUpdated_ts AS DATE)) > 60, false) AS is_late_reported,
           coalesce(raw_value = '0', false) AS is_explicit_zero,
           (raw_value IS NULL OR regexp_full_match(raw_value, ' *')) AS is_missing_value
    FROM lagged l
),
bridge AS (
    SELECT id AS program_uid, healthArea AS health_area, country, unnest(dataElements) AS dataElement_uid
    FROM programs
),
fact AS (
    SELECT f.*, b.program_uid, b.health_area, b.country, strftime(f.period_start, '%Y-%m') AS year_month
    FROM flagged f
    LEFT JOIN bridge b ON f.dataElement_uid = b.dataElement_uid AND f.country_name = b.country
),
expected AS (
    SELECT country, count(DISTINCT dataElement_uid) AS expected_indicators
    FROM bridge GROUP BY country
),
completeness AS (
    SELECT g.orgUnit_uid, g.facility_name, g.country_name, g.period, g.reported_count, g.reported_set,
           x.country, x.expected_indicators,
           CASE WHEN x.expected_indicators <> 0 THEN
               CAST(round(CAST(CAST(g.reported_count / x.expected_indicators * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE)
           END AS completeness_percent
    FROM (
        SELECT orgUnit_uid, facility_name, country_name, period,
               count(*) AS reported_count,
               list_sort(list_distinct(list(dataElement_uid))) AS reported_set
        FROM hier WHERE typed_value IS NOT NULL
        GROUP BY ALL
    ) g
    LEFT JOIN expected x ON g.country_name = x.country
),
by_country AS (
    SELECT country_name, period,
           CASE WHEN count(completeness_percent) > 0 THEN
               floor((2 * sum(CAST(round(completeness_percent * 10) AS BIGINT)) + count(completeness_percent))
                     / (2 * count(completeness_percent))) / 10
           END AS avg_completeness_percent
    FROM completeness GROUP BY ALL
)
,
valid_lagged AS (
    SELECT p.*,
           last_day(period_start) AS period_end,
           CAST(lastUpdated_ts AS DATE) AS lastUpdated_date,
           CAST(date_diff('day', last_day(period_start), CAST(lastUpdated_ts AS DATE)) AS INTEGER) AS days_since_period_end,
           coalesce(date_diff('day', last_day(period_start), CAST(lastUpdated_ts AS DATE)) > 60, false) AS is_late_reported,
           coalesce(raw_value = '0', false) AS is_explicit_zero,
           (raw_value IS NULL OR regexp_full_match(raw_value, ' *')) AS is_missing_value,
           strftime(period_start, '%Y-%m') AS year_month
    FROM valid_parsed p
)
,
current_typed AS (
    SELECT dataElement_uid, period, orgUnit_uid, categoryOptionCombo_uid, attributeOptionCombo_uid, max(typed_value) AS typed_value
    FROM typed GROUP BY ALL
),
unit_totals AS (
    SELECT orgUnit_uid, dataElement_uid, substr(period, 1, 4) || '-' || substr(period, 5, 2) AS year_month,
           CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 5, 2) AS INTEGER) AS month_no,
           sum(CAST(CAST(typed_value AS VARCHAR) AS DECIMAL(24, 6))) AS total
    FROM current_typed
    WHERE typed_value IS NOT NULL AND regexp_full_match(substr(period, 1, 6), '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY ALL
),
forms AS (
    SELECT DISTINCT id AS dataSet_uid, program AS program_uid, timelyDays FROM data_sets
),
form_elements AS (
    SELECT DISTINCT id AS dataSet_uid, unnest(dataElements) AS dataElement_uid FROM data_sets
),
assigned AS (
    SELECT DISTINCT dataSet AS dataSet_uid, orgUnit AS orgUnit_uid FROM data_set_units WHERE dataSet IN (SELECT id FROM data_sets)
),
completions AS (
    SELECT c.dataSet AS dataSet_uid, c.orgUnit AS orgUnit_uid,
           make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 5, 2) AS INTEGER), 1) AS month,
           CASE WHEN regexp_full_match(c.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN CAST(TRY_CAST(c.date AS TIMESTAMP) AS DATE) END AS completed_on
    FROM data_set_completions c
    WHERE CASE WHEN regexp_full_match(substr(period, 1, 6), '[0-9]{4}(0[1-9]|1[0-2])') THEN true ELSE false END
)
