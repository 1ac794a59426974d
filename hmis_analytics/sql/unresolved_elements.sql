SELECT v.* FROM valid v WHERE NOT EXISTS (SELECT 1 FROM elements e WHERE e.dataElement_uid = v.dataElement_uid)
