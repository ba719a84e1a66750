SELECT business_id,
    count(schedule) > 0 AS has_hours,
    bool_or(is_late AND weekday = 'monday') AS monday,
    bool_or(is_late AND weekday = 'tuesday') AS tuesday,
    bool_or(is_late AND weekday = 'wednesday') AS wednesday,
    bool_or(is_late AND weekday = 'thursday') AS thursday,
    bool_or(is_late AND weekday = 'friday') AS friday,
    bool_or(is_late AND weekday = 'saturday') AS saturday,
    bool_or(is_late AND weekday = 'sunday') AS sunday
FROM open_days
GROUP BY ALL
