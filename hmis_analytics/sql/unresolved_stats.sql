SELECT
    (SELECT count(*) FROM valid v WHERE NOT EXISTS (SELECT 1 FROM elements e WHERE e.dataElement_uid = v.dataElement_uid)) AS unresolved_de,
    (SELECT count(*) FROM valid v WHERE v.categoryOptionCombo_uid IS NULL
        OR NOT EXISTS (SELECT 1 FROM combos c WHERE c.categoryOptionCombo_uid = v.categoryOptionCombo_uid)) AS unresolved_coc,
    (SELECT count(*) FROM valid v WHERE NOT EXISTS (SELECT 1 FROM org_units o WHERE o.id = v.orgUnit_uid)) AS unresolved_ou
