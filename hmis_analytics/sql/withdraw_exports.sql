-- chain input: before_and_after_withdrawal
keys AS (
    SELECT CASE WHEN regexp_full_match(substr(period, 1, 6), '[0-9]{4}(0[1-9]|1[0-2])')
                THEN substr(period, 1, 4) || '-' || substr(period, 5, 2) END AS year_month,
           bool_or(faulty) AS was_faulty, bool_or(withdrawn) AS remains
    FROM chain_input
    GROUP BY dataElement_uid, period, orgUnit_uid, categoryOptionCombo_uid, attributeOptionCombo_uid
),
moved AS (
    SELECT year_month, count(*) FILTER (WHERE was_faulty AND remains) AS keys_restored,
           count(*) FILTER (WHERE NOT remains) AS keys_removed
    FROM keys GROUP BY ALL
),
months AS (
    SELECT year_month, count(*) FILTER (WHERE NOT withdrawn) AS rows_before, count(*) FILTER (WHERE withdrawn) AS rows_after
    FROM fact GROUP BY ALL
)
SELECT m.year_month, m.rows_before, m.rows_after, k.keys_restored, k.keys_removed
FROM months m JOIN moved k ON m.year_month IS NOT DISTINCT FROM k.year_month
