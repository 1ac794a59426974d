n AS (SELECT DISTINCT id, name FROM org_units),
u AS (
    SELECT DISTINCT o.id AS orgUnit_uid, nr.name AS region_name, nd.name AS district_name
    FROM org_units o
    LEFT JOIN n nr ON nr.id = string_split(o.path, '/')[3]
    LEFT JOIN n nd ON nd.id = string_split(o.path, '/')[4]
),
c AS (SELECT c.*, u.region_name, u.district_name FROM completeness c LEFT JOIN u ON u.orgUnit_uid = c.orgUnit_uid),
g AS (
    SELECT 'district' AS level, country_name, region_name, district_name, period, completeness_percent FROM c
    UNION ALL SELECT 'region', country_name, region_name, NULL, period, completeness_percent FROM c
    UNION ALL SELECT 'country', country_name, NULL, NULL, period, completeness_percent FROM c
)
SELECT level, country_name, region_name, district_name, period, count(*) AS units,
       CASE WHEN count(completeness_percent) > 0 THEN
           floor((2 * sum(CAST(round(completeness_percent * 10) AS BIGINT)) + count(completeness_percent))
                 / (2 * count(completeness_percent))) / 10
       END AS avg_completeness_percent
FROM g GROUP BY ALL
