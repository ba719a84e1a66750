SELECT state, city,
    count(*) AS business_count,
    count(*) - count(hours) AS no_hours,
    count(hours) FILTER (coalesce(hours.monday, hours.tuesday, hours.wednesday, hours.thursday,
        hours.friday, hours.saturday, hours.sunday) IS NULL) AS empty_week,
    count(hours) - count(hours.monday) AS closed_monday,
    count(hours) - count(hours.tuesday) AS closed_tuesday,
    count(hours) - count(hours.wednesday) AS closed_wednesday,
    count(hours) - count(hours.thursday) AS closed_thursday,
    count(hours) - count(hours.friday) AS closed_friday,
    count(hours) - count(hours.saturday) AS closed_saturday,
    count(hours) - count(hours.sunday) AS closed_sunday
FROM businesses
WHERE is_open <> 0
GROUP BY ALL
