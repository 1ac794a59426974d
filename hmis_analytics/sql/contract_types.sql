SELECT * FROM (VALUES
    ('dataElement_uid', 'string', 'string', true),
    ('dataElement_name', 'string', 'string', true),
    ('orgUnit_uid', 'string', 'string', true),
    ('facility_uid', 'string', 'string', true),
    ('period', 'string', 'string', true),
    ('year_month', 'string', 'string', true),
    ('typed_value', 'double', 'double', true),
    ('is_late_reported', 'boolean', 'boolean', true)
) AS t("column", declared_type, actual_type, passed)
