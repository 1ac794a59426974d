SELECT 'quarantine_rate' AS gate,
       CAST((SELECT count(*) FROM quarantine) AS DOUBLE) / greatest(1, (SELECT count(*) FROM records)) AS "value",
       0.10 AS threshold,
       CAST((SELECT count(*) FROM quarantine) AS DOUBLE) / greatest(1, (SELECT count(*) FROM records)) <= 0.10 AS passed
UNION ALL
SELECT 'fact_non_empty', CAST((SELECT count(*) FROM fact) AS DOUBLE), 1.0, (SELECT count(*) FROM fact) >= 1
