u AS (SELECT DISTINCT id, name, level, parent.id AS parent_id, path FROM org_units),
n AS (SELECT DISTINCT id, name FROM org_units)
SELECT u.id AS orgUnit_uid, u.name AS orgUnit_name, u.level AS orgUnit_level, u.parent_id AS parent_uid,
       nc.name AS country_name, nr.name AS region_name, nd.name AS district_name
FROM u
LEFT JOIN n nc ON nc.id = string_split(u.path, '/')[2]
LEFT JOIN n nr ON nr.id = string_split(u.path, '/')[3]
LEFT JOIN n nd ON nd.id = string_split(u.path, '/')[4]
