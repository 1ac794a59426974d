SELECT dataElement_uid, period, orgUnit_uid, categoryOptionCombo_uid, attributeOptionCombo_uid,
       count(*) AS rows, count(DISTINCT raw_value) AS distinct_raw_values, count(DISTINCT export_id) AS exports
FROM valid GROUP BY ALL HAVING count(*) >= 2
