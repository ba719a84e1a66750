SELECT kind AS report, state, city, postal_code, p, weekday, NULL::VARCHAR AS business_id,
    clock[:2]::BIGINT * 60 + clock[4:]::BIGINT AS value
FROM area_times
WHERE NOT is_updated
UNION ALL
SELECT 'open_past_2100', state, city, NULL, NULL, weekday, NULL, count(*) FILTER (is_late)
FROM open_days
GROUP BY state, city, weekday
UNION ALL
SELECT 'coolest', state, city, postal_code, NULL, NULL, business_id, cool_count
FROM sunday_winners
