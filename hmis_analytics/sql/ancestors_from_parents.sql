u AS (SELECT DISTINCT id, parent.id AS parent_id, path FROM org_units),
walk AS (
    SELECT id AS unit, id AS cur, [id] AS chain_up, 0 AS depth, false AS ended, NULL::BOOLEAN AS ok
    FROM u
    UNION ALL
    SELECT w.unit,
           CASE WHEN l.id IS NOT NULL AND l.parent_id IS NOT NULL AND NOT list_contains(w.chain_up, l.parent_id) THEN l.parent_id ELSE w.cur END,
           CASE WHEN l.id IS NOT NULL AND l.parent_id IS NOT NULL AND NOT list_contains(w.chain_up, l.parent_id)
                THEN list_append(w.chain_up, l.parent_id) ELSE w.chain_up END,
           CASE WHEN l.id IS NOT NULL AND l.parent_id IS NOT NULL AND NOT list_contains(w.chain_up, l.parent_id) THEN w.depth + 1 ELSE w.depth END,
           NOT (l.id IS NOT NULL AND l.parent_id IS NOT NULL AND NOT list_contains(w.chain_up, l.parent_id)),
           CASE WHEN l.id IS NOT NULL AND l.parent_id IS NULL THEN true
                WHEN l.id IS NULL OR list_contains(w.chain_up, l.parent_id) THEN false END
    FROM walk w LEFT JOIN u l ON l.id = w.cur
    WHERE NOT w.ended
),
done AS (SELECT * FROM walk WHERE ended)
SELECT d.unit AS orgUnit_uid,
       CASE WHEN d.ok THEN d.cur END AS root_uid,
       CAST(CASE WHEN d.ok THEN d.depth END AS INTEGER) AS depth,
       CASE WHEN d.ok THEN '/' || array_to_string(list_reverse(d.chain_up), '/') END AS chain,
       NOT d.ok AS broken,
       coalesce(d.ok AND '/' || array_to_string(list_reverse(d.chain_up), '/') = u.path, false) AS matches_path
FROM done d JOIN u ON u.id = d.unit
