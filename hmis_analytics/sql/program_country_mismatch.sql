SELECT DISTINCT id AS program_uid, country FROM programs p
WHERE p.country IS NULL OR NOT EXISTS (SELECT 1 FROM org_units o WHERE o.level = 1 AND o.name = p.country)
