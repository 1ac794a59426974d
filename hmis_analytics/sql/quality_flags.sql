SELECT export_id, dataElement_uid, period, orgUnit_uid, categoryOptionCombo_uid, attributeOptionCombo_uid, raw_value,
       days_since_period_end, is_late_reported, is_explicit_zero, is_missing_value
FROM valid_lagged
