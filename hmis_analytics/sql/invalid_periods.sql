SELECT period, count(*) AS rows, strftime(any_value(period_start), '%Y-%m') AS parsed_month
FROM valid_parsed WHERE NOT coalesce(regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])'), false)
GROUP BY period
