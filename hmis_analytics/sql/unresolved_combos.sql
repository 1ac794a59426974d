SELECT v.* FROM valid v
WHERE v.categoryOptionCombo_uid IS NULL
   OR NOT EXISTS (SELECT 1 FROM combos c WHERE c.categoryOptionCombo_uid = v.categoryOptionCombo_uid)
