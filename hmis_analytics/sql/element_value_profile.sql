SELECT dataElement_uid, count(*) AS rows, count(typed_value) AS typed_rows,
       count(*) FILTER (WHERE typed_value = 0) AS zero_rows,
       count(*) FILTER (WHERE raw_value IS NULL OR regexp_full_match(raw_value, ' *')) AS missing_rows,
       min(typed_value) AS min_value, max(typed_value) AS max_value, avg(typed_value) AS mean_value
FROM typed GROUP BY ALL
