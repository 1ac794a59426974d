SELECT DISTINCT e.id AS dataElement_uid, e.name AS dataElement_name FROM element_entries
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.dataElement_uid = e.id)
