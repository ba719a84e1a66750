SELECT state, city, hour_of_day,
    count(*) FILTER (is_open_then AND weekday = 'monday') AS monday,
    count(*) FILTER (is_open_then AND weekday = 'tuesday') AS tuesday,
    count(*) FILTER (is_open_then AND weekday = 'wednesday') AS wednesday,
    count(*) FILTER (is_open_then AND weekday = 'thursday') AS thursday,
    count(*) FILTER (is_open_then AND weekday = 'friday') AS friday,
    count(*) FILTER (is_open_then AND weekday = 'saturday') AS saturday,
    count(*) FILTER (is_open_then AND weekday = 'sunday') AS sunday
FROM (
    SELECT *,
        printf('%02d:00', hour_of_day) AS t,
        is_whole AND opening <= t AND (closing > t OR closing < opening) AS is_open_then
    FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM open_days)
)
GROUP BY ALL
