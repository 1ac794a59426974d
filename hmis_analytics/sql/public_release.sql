-- chain input: current_rows
districts AS (
    SELECT u.country_uid, u.district_uid, t.dataElement_uid, t.year_month, sum(t.total) AS total
    FROM unit_totals t
    JOIN (SELECT DISTINCT orgUnit_uid, string_split(orgUnit_path, '/')[2] AS country_uid, string_split(orgUnit_path, '/')[4] AS district_uid FROM orgs) u
      ON u.orgUnit_uid = t.orgUnit_uid
    WHERE u.district_uid IS NOT NULL AND t.dataElement_uid IN (SELECT e.id FROM element_entries WHERE e.aggregationType = 'SUM')
    GROUP BY ALL
),
positive AS (
    SELECT *, row_number() OVER upwards AS place, sum(total) OVER upwards AS upto
    FROM districts WHERE total > 0
    WINDOW upwards AS (PARTITION BY country_uid, dataElement_uid, year_month ORDER BY total, district_uid ROWS UNBOUNDED PRECEDING)
),
-- With any hidden district, so many are hidden; NULL if even all of them are too few.
hiding AS (
    SELECT country_uid, dataElement_uid, year_month,
           min(place) FILTER (place >= 2 AND place >= n_small AND upto > place) AS n_hidden
    FROM (SELECT *, count(*) FILTER (total < 5) OVER (PARTITION BY country_uid, dataElement_uid, year_month) AS n_small FROM positive)
    WHERE n_small > 0 GROUP BY ALL
)
SELECT d.country_uid, d.district_uid, d.dataElement_uid, d.year_month,
       CASE WHEN h.year_month IS NULL OR d.total <= 0 OR p.place > h.n_hidden THEN CAST(d.total AS DOUBLE) END AS published_total
FROM districts d
LEFT JOIN positive p ON p.country_uid IS NOT DISTINCT FROM d.country_uid AND p.district_uid = d.district_uid
    AND p.dataElement_uid = d.dataElement_uid AND p.year_month = d.year_month
LEFT JOIN hiding h ON h.country_uid IS NOT DISTINCT FROM d.country_uid AND h.dataElement_uid = d.dataElement_uid AND h.year_month = d.year_month
UNION ALL
SELECT d.country_uid, NULL, d.dataElement_uid, d.year_month,
       CASE WHEN NOT (sum(d.total) > 0 AND sum(d.total) < 5) AND (any_value(h.year_month) IS NULL OR any_value(h.n_hidden) IS NOT NULL)
            THEN CAST(sum(d.total) AS DOUBLE) END
FROM districts d
LEFT JOIN hiding h ON h.country_uid IS NOT DISTINCT FROM d.country_uid AND h.dataElement_uid = d.dataElement_uid AND h.year_month = d.year_month
GROUP BY d.country_uid, d.dataElement_uid, d.year_month
