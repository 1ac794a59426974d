SELECT export_id, dataElement_uid, period, orgUnit_uid, categoryOptionCombo_uid, attributeOptionCombo_uid, raw_value,
       storedBy, created, lastUpdated, "comment", followup, dataElement_name, valueType, categoryOptionCombo_name,
       orgUnit_name, orgUnit_level, orgUnit_path, country_uid, region_uid, district_uid, facility_uid, country_name,
       region_name, district_name, facility_name, facility_level, typed_value, period_start, period_end, lastUpdated_ts,
       lastUpdated_date, days_since_period_end, is_late_reported, is_explicit_zero, is_missing_value, program_uid,
       health_area, country, year_month
FROM fact WHERE health_area = 'Malaria' AND year_month = '2024-03'
