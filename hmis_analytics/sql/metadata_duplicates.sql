SELECT snapshot_id, e.id AS dataElement_uid, count(*) AS entries,
       list_sort(list_distinct(list(e.name) FILTER (WHERE e.name IS NOT NULL))) AS names
FROM (SELECT snapshot_id, unnest(dataElements) AS e FROM metadata_exports)
GROUP BY ALL HAVING count(*) >= 2
