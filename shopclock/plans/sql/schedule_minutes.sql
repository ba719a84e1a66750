SELECT business_id, weekday, schedule, opening, closing, open_min, close_min
FROM parsed_days
WHERE NOT is_updated
