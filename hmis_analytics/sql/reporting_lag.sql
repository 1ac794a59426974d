SELECT export_id, dataElement_uid, period, orgUnit_uid, categoryOptionCombo_uid, attributeOptionCombo_uid, lastUpdated,
       period_start, period_end, lastUpdated_ts, lastUpdated_date, days_since_period_end
FROM valid_lagged
