-- chain input: current_rows
pairs AS (
    SELECT DISTINCT a.orgUnit_uid, f.dataElement_uid
    FROM assigned a JOIN form_elements f ON f.dataSet_uid = a.dataSet_uid
    WHERE f.dataElement_uid IN (SELECT e.id FROM element_entries WHERE e.aggregationType = 'SUM')
),
cells AS (
    SELECT p.*, m.year_month, m.month_no FROM pairs p CROSS JOIN (SELECT DISTINCT year_month, month_no FROM unit_totals) m
),
past AS (
    SELECT c.orgUnit_uid, c.dataElement_uid, c.year_month, list_sort(list(t.total)) AS l
    FROM cells c JOIN unit_totals t
      ON t.orgUnit_uid = c.orgUnit_uid AND t.dataElement_uid = c.dataElement_uid AND t.month_no BETWEEN c.month_no - 12 AND c.month_no - 1
    GROUP BY ALL
),
known AS (
    SELECT c.*, t.total, (l[(len(l) + 1) // 2] + l[len(l) // 2 + 1]) AS fill2
    FROM cells c
    LEFT JOIN unit_totals t ON t.orgUnit_uid = c.orgUnit_uid AND t.dataElement_uid = c.dataElement_uid AND t.year_month = c.year_month
    LEFT JOIN past h ON h.orgUnit_uid = c.orgUnit_uid AND h.dataElement_uid = c.dataElement_uid AND h.year_month = c.year_month
)
SELECT n.name AS country_name, k.dataElement_uid, k.year_month,
       count(k.total) AS reported_units,
       count(*) FILTER (k.total IS NULL AND k.fill2 IS NOT NULL) AS filled_units,
       count(*) FILTER (k.total IS NULL AND k.fill2 IS NULL) AS empty_units,
       CAST(coalesce(sum(k.total), 0) AS DOUBLE) AS reported_total,
       CAST(coalesce(sum(coalesce(2 * k.total, k.fill2)), 0) AS DOUBLE) / 2 AS filled_total
FROM known k
LEFT JOIN orgs o ON o.orgUnit_uid = k.orgUnit_uid
LEFT JOIN (SELECT DISTINCT id, name FROM org_units) n ON n.id = string_split(o.orgUnit_path, '/')[2]
GROUP BY ALL
