u AS (
    SELECT DISTINCT id, name, level, path, parent.id AS parent_id,
           string_split(regexp_replace(path, '^/', ''), '/') AS items
    FROM org_units
),
ids AS (SELECT DISTINCT id FROM org_units),
unknown AS (
    SELECT u.id, bool_or(ids.id IS NULL) AS unknown_ancestor
    FROM (SELECT id, unnest(items[1:len(items) - 1]) AS item FROM u WHERE path IS NOT NULL AND len(items) > 1) u
    LEFT JOIN ids ON ids.id = u.item
    GROUP BY u.id
),
p AS (
    SELECT u.id AS orgUnit_uid,
           list_sort(list_filter([
               CASE WHEN name IS NULL OR regexp_full_match(name, ' *') THEN 'no_name' END,
               CASE WHEN level IS NULL THEN 'no_level' END,
               CASE WHEN path IS NULL THEN 'no_path' END,
               CASE WHEN path IS NOT NULL AND level IS NOT NULL AND level <> len(items) THEN 'level_mismatch' END,
               CASE WHEN path IS NOT NULL AND items[len(items)] IS DISTINCT FROM u.id THEN 'path_not_self' END,
               CASE WHEN path IS NOT NULL AND (
                        (parent_id IS NULL AND len(items) >= 2)
                     OR (parent_id IS NOT NULL AND len(items) = 1)
                     OR (parent_id IS NOT NULL AND len(items) >= 2 AND parent_id IS DISTINCT FROM items[len(items) - 1]))
                    THEN 'parent_mismatch' END,
               CASE WHEN coalesce(k.unknown_ancestor, false) THEN 'unknown_ancestor' END
           ], lambda x: x IS NOT NULL)) AS problems
    FROM u LEFT JOIN unknown k ON k.id = u.id
)
SELECT * FROM p WHERE len(problems) > 0
