SELECT export_id, dataElement_uid, period, orgUnit_uid, categoryOptionCombo_uid, valueType, raw_value FROM typed
WHERE valueType IN ('BOOLEAN', 'INTEGER_ZERO_OR_POSITIVE', 'NUMBER', 'PERCENTAGE')
  AND raw_value IS NOT NULL AND NOT regexp_full_match(raw_value, ' *') AND typed_value IS NULL
