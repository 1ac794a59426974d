snaps AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id DESC) AS k, dataElements FROM metadata_exports),
entries AS (
    SELECT k, e.id AS uid,
           coalesce(e.name, chr(0)) AS name, coalesce(e.shortName, chr(0)) AS shortName, coalesce(e.code, chr(0)) AS code,
           coalesce(e.valueType, chr(0)) AS valueType, coalesce(e.domainType, chr(0)) AS domainType,
           coalesce(e.aggregationType, chr(0)) AS aggregationType,
           coalesce(CAST(e.zeroIsSignificant AS VARCHAR), chr(0)) AS zeroIsSignificant,
           coalesce(e.categoryCombo.id, chr(0)) AS categoryCombo,
           coalesce(array_to_string(list_sort(list_distinct([coalesce(g.id, chr(1)) FOR g IN e.dataElementGroups])), chr(2)), chr(0)) AS dataElementGroups
    FROM (SELECT k, unnest(dataElements) AS e FROM snaps WHERE k <= 2)
),
sets AS (
    SELECT uid, k,
           list_sort(list_distinct(list(name))) AS name, list_sort(list_distinct(list(shortName))) AS shortName,
           list_sort(list_distinct(list(code))) AS code, list_sort(list_distinct(list(valueType))) AS valueType,
           list_sort(list_distinct(list(domainType))) AS domainType,
           list_sort(list_distinct(list(aggregationType))) AS aggregationType,
           list_sort(list_distinct(list(zeroIsSignificant))) AS zeroIsSignificant,
           list_sort(list_distinct(list(categoryCombo))) AS categoryCombo,
           list_sort(list_distinct(list(dataElementGroups))) AS dataElementGroups
    FROM entries GROUP BY ALL
),
o AS (SELECT * FROM sets WHERE k = 2),
n AS (SELECT * FROM sets WHERE k = 1),
j AS (
    SELECT coalesce(o.uid, n.uid) AS dataElement_uid,
           CASE WHEN o.uid IS NULL THEN 'added' WHEN n.uid IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN o.uid IS NULL OR n.uid IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
               CASE WHEN o.aggregationType <> n.aggregationType THEN 'aggregationType' END,
               CASE WHEN o.categoryCombo <> n.categoryCombo THEN 'categoryCombo' END,
               CASE WHEN o.code <> n.code THEN 'code' END,
               CASE WHEN o.dataElementGroups <> n.dataElementGroups THEN 'dataElementGroups' END,
               CASE WHEN o.domainType <> n.domainType THEN 'domainType' END,
               CASE WHEN o.name <> n.name THEN 'name' END,
               CASE WHEN o.shortName <> n.shortName THEN 'shortName' END,
               CASE WHEN o.valueType <> n.valueType THEN 'valueType' END,
               CASE WHEN o.zeroIsSignificant <> n.zeroIsSignificant THEN 'zeroIsSignificant' END
           ], lambda x: x IS NOT NULL) END AS changed_fields
    FROM o FULL OUTER JOIN n ON o.uid IS NOT DISTINCT FROM n.uid
)
SELECT * FROM j WHERE change <> 'changed' OR len(changed_fields) > 0
