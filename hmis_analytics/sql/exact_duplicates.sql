SELECT *, count(*) AS copies FROM valid GROUP BY ALL HAVING count(*) >= 2
