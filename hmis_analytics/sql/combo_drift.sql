snaps AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id DESC) AS k, categoryOptionCombos FROM metadata_exports),
entries AS (SELECT k, c.id AS uid, c.name AS name FROM (SELECT k, unnest(categoryOptionCombos) AS c FROM snaps WHERE k <= 2)),
sets AS (
    SELECT uid, k, count(DISTINCT coalesce(name, chr(0) || 'null')) AS n_names,
           list_sort(list_distinct(list(coalesce(name, chr(0) || 'null')))) AS names, min(name) AS any_name
    FROM entries GROUP BY ALL
),
o AS (SELECT * FROM sets WHERE k = 2),
n AS (SELECT * FROM sets WHERE k = 1)
SELECT coalesce(o.uid, n.uid) AS categoryOptionCombo_uid,
       CASE WHEN o.uid IS NULL THEN 'added' WHEN n.uid IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.n_names = 1 THEN o.any_name END AS old_name,
       CASE WHEN n.n_names = 1 THEN n.any_name END AS new_name
FROM o FULL OUTER JOIN n ON o.uid IS NOT DISTINCT FROM n.uid
WHERE o.uid IS NULL OR n.uid IS NULL OR o.names <> n.names
