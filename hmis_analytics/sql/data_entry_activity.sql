SELECT lower(storedBy) AS "user", year_month, count(*) AS records, count(DISTINCT orgUnit_uid) AS units,
       count(*) FILTER (WHERE is_late_reported) AS late_records,
       CAST(round(CAST(CAST(count(*) FILTER (WHERE is_late_reported) / count(*) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS late_percent
FROM valid_lagged GROUP BY ALL
