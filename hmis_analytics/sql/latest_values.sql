-- chain input: current_rows
SELECT dataElement_uid, period, orgUnit_uid, categoryOptionCombo_uid, attributeOptionCombo_uid, export_id, raw_value, lastUpdated
FROM chain_input
