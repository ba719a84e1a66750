SELECT business_id, weekday, schedule,
    CASE
        WHEN rtrim(schedule, '-') = '' THEN 'empty'
        WHEN len(split(rtrim(schedule, '-'), '-')) <> 2 THEN 'piece_count'
        WHEN opening IS NULL THEN 'bad_opening'
        WHEN closing IS NULL THEN 'bad_closing'
        ELSE 'out_of_range'
    END AS reason
FROM parsed_days
WHERE NOT is_updated AND schedule IS NOT NULL AND NOT is_sound
