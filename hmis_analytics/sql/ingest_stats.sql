SELECT (SELECT count(*) FROM records) AS exploded_total,
       (SELECT count(*) FROM quarantine) AS quarantined,
       (SELECT count(*) FROM valid) AS valid,
       (SELECT count(*) FROM value_exports) AS export_documents,
       coalesce((SELECT len(dataElements) FROM latest_meta), 0) AS data_elements,
       coalesce((SELECT len(categoryOptionCombos) FROM latest_meta), 0) AS category_option_combos,
       (SELECT count(*) FROM org_units) AS org_units,
       (SELECT count(*) FROM programs) AS programs
