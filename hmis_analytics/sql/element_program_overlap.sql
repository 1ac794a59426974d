SELECT country, dataElement_uid, list_sort(list_distinct(list(program_uid))) AS programs,
       CAST(count(DISTINCT program_uid) AS BIGINT) AS n
FROM bridge WHERE dataElement_uid IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT program_uid) >= 2
