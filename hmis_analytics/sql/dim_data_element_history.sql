snapshots AS (
    SELECT snapshot_id, date, row_number() OVER (ORDER BY snapshot_id) AS k FROM metadata_exports
),
held AS (
    SELECT DISTINCT k, e.id AS id, e.name AS name, e.valueType AS valueType
    FROM (SELECT s.k, unnest(m.dataElements) AS e FROM metadata_exports m JOIN snapshots s ON s.snapshot_id = m.snapshot_id)
),
edges AS (
    SELECT h.*, p.k IS NULL AS starts, n.k IS NULL AS ends
    FROM held h
    LEFT JOIN held p ON p.k = h.k - 1 AND p.id = h.id AND p.name IS NOT DISTINCT FROM h.name AND p.valueType IS NOT DISTINCT FROM h.valueType
    LEFT JOIN held n ON n.k = h.k + 1 AND n.id = h.id AND n.name IS NOT DISTINCT FROM h.name AND n.valueType IS NOT DISTINCT FROM h.valueType
),
runs AS (
    SELECT a.id, a.name, a.valueType, a.k AS first, min(b.k) AS last
    FROM edges a
    JOIN edges b ON b.ends AND b.k >= a.k AND b.id = a.id AND b.name IS NOT DISTINCT FROM a.name AND b.valueType IS NOT DISTINCT FROM a.valueType
    WHERE a.starts GROUP BY ALL
)
SELECT r.id AS dataElement_uid, r.name AS dataElement_name, r.valueType, f.snapshot_id AS first_snapshot_id,
       f.date AS valid_from, t.date AS valid_to, t.k IS NULL AS is_current
FROM runs r JOIN snapshots f ON f.k = r.first LEFT JOIN snapshots t ON t.k = r.last + 1
