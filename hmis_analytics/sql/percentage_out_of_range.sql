SELECT export_id, dataElement_uid, period, orgUnit_uid, raw_value, typed_value FROM typed
WHERE valueType = 'PERCENTAGE' AND (typed_value < 0 OR typed_value > 100)
