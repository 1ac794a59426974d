-- chain input: merged_rows
before_rows AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (
            PARTITION BY dataElement_uid, period, orgUnit_uid, categoryOptionCombo_uid, attributeOptionCombo_uid
            ORDER BY lastUpdated_ts DESC NULLS LAST, raw_value DESC NULLS LAST, export_id ASC, lastUpdated DESC NULLS LAST) AS rn
        FROM valid_parsed p) WHERE rn = 1
),
keyed AS (
    SELECT CASE WHEN regexp_full_match(substr(a.period, 1, 6), '[0-9]{4}(0[1-9]|1[0-2])')
                THEN substr(a.period, 1, 4) || '-' || substr(a.period, 5, 2) END AS year_month,
           b.export_id IS NOT NULL AS in_before,
           b.export_id IS NOT NULL AND (b.raw_value IS DISTINCT FROM a.raw_value OR b.lastUpdated IS DISTINCT FROM a.lastUpdated) AS changed
    FROM chain_input a
    LEFT JOIN before_rows b
      ON a.dataElement_uid IS NOT DISTINCT FROM b.dataElement_uid AND a.period IS NOT DISTINCT FROM b.period
     AND a.orgUnit_uid IS NOT DISTINCT FROM b.orgUnit_uid
     AND a.categoryOptionCombo_uid IS NOT DISTINCT FROM b.categoryOptionCombo_uid
     AND a.attributeOptionCombo_uid IS NOT DISTINCT FROM b.attributeOptionCombo_uid
),
per_month AS (
    SELECT year_month, count(*) FILTER (WHERE NOT in_before) AS keys_added, count(*) FILTER (WHERE changed) AS keys_changed,
           count(*) FILTER (WHERE in_before) AS keys_before
    FROM keyed GROUP BY ALL
),
incoming AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(substr(period, 1, 6), '[0-9]{4}(0[1-9]|1[0-2])')
                THEN substr(period, 1, 4) || '-' || substr(period, 5, 2) END AS year_month
    FROM delivery
),
status AS (
    SELECT i.year_month,
           CASE WHEN p.keys_before = 0 THEN 'new' WHEN p.keys_added + p.keys_changed > 0 THEN 'changed' ELSE 'unchanged' END AS status
    FROM incoming i JOIN per_month p ON i.year_month IS NOT DISTINCT FROM p.year_month
),
rows_after AS (SELECT year_month, count(*) AS rows_after FROM fact GROUP BY ALL)
SELECT r.year_month,
       CASE WHEN s.status IN ('new', 'changed') THEN s.status ELSE 'untouched' END AS status,
       r.rows_after
FROM rows_after r LEFT JOIN status s ON r.year_month IS NOT DISTINCT FROM s.year_month
