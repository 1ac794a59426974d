all_records AS (
    SELECT export_id, (dataElement IS NULL OR period IS NULL OR orgUnit IS NULL) AS bad FROM data_values
    UNION ALL
    SELECT export_id, (dataElement IS NULL OR period IS NULL OR orgUnit IS NULL) AS bad FROM value_updates
),
per_doc AS (
    SELECT export_id, count(*) AS records, count(*) FILTER (WHERE bad) AS quarantined FROM all_records GROUP BY 1
)
SELECT e.export_id, e.received_at,
       coalesce(p.records, 0) AS records,
       coalesce(p.quarantined, 0) AS quarantined,
       (e.responseType IS NULL OR e.exportDate IS NULL
        OR NOT coalesce(regexp_full_match(e.exportDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                        AND TRY_CAST(e.exportDate AS TIMESTAMP) IS NOT NULL, false)) AS corrupt_envelope
FROM value_exports e LEFT JOIN per_doc p ON e.export_id = p.export_id
