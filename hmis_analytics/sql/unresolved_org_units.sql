SELECT v.* FROM valid v WHERE NOT EXISTS (SELECT 1 FROM org_units o WHERE o.id = v.orgUnit_uid)
