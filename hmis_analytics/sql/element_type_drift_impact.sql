sides AS (
    SELECT place, e.id AS id, count(DISTINCT coalesce(e.valueType, '')) AS kinds, max(e.valueType) AS valueType
    FROM (
        SELECT row_number() OVER (ORDER BY snapshot_id DESC) AS place, dataElements FROM metadata_exports
    ) s, unnest(s.dataElements) AS u(e)
    GROUP BY ALL
),
retyped AS (
    SELECT n.id, o.valueType AS old_valueType, n.valueType AS new_valueType
    FROM sides n JOIN sides o ON o.id = n.id
    WHERE n.place = 1 AND o.place = 2 AND n.kinds = 1 AND o.kinds = 1 AND o.valueType IS DISTINCT FROM n.valueType
),
both_ways AS (
    SELECT v.*, r.old_valueType, r.new_valueType,
           CAST(CASE
               WHEN old_valueType = 'BOOLEAN' THEN
                   CASE WHEN raw_value IN ('true', 'True', '1') THEN 1.0 WHEN raw_value IN ('false', 'False', '0') THEN 0.0 END
               WHEN old_valueType = 'INTEGER_ZERO_OR_POSITIVE' THEN
                   CASE WHEN regexp_full_match(raw_value, '[0-9]+') THEN TRY_CAST(raw_value AS INTEGER) END
               WHEN old_valueType IN ('NUMBER', 'PERCENTAGE') THEN
                   CASE WHEN regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(raw_value AS DOUBLE) END
           END AS DOUBLE) AS old_typed_value,
           CAST(CASE
               WHEN new_valueType = 'BOOLEAN' THEN
                   CASE WHEN raw_value IN ('true', 'True', '1') THEN 1.0 WHEN raw_value IN ('false', 'False', '0') THEN 0.0 END
               WHEN new_valueType = 'INTEGER_ZERO_OR_POSITIVE' THEN
                   CASE WHEN regexp_full_match(raw_value, '[0-9]+') THEN TRY_CAST(raw_value AS INTEGER) END
               WHEN new_valueType IN ('NUMBER', 'PERCENTAGE') THEN
                   CASE WHEN regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(raw_value AS DOUBLE) END
           END AS DOUBLE) AS new_typed_value
    FROM valid v JOIN retyped r ON r.id = v.dataElement_uid
)
SELECT export_id, dataElement_uid, period, orgUnit_uid, categoryOptionCombo_uid, attributeOptionCombo_uid, raw_value,
       old_valueType, new_valueType, old_typed_value, new_typed_value
FROM both_ways WHERE old_typed_value IS DISTINCT FROM new_typed_value
