SELECT ['postal_code', 'city', 'state', 'all'][bit_count(grouping(state, city, postal_code)) + 1] AS level,
    state, city, postal_code,
    count(DISTINCT business_id) AS business_count,
    count(*) FILTER (is_late AND weekday = 'monday') AS monday,
    count(*) FILTER (is_late AND weekday = 'tuesday') AS tuesday,
    count(*) FILTER (is_late AND weekday = 'wednesday') AS wednesday,
    count(*) FILTER (is_late AND weekday = 'thursday') AS thursday,
    count(*) FILTER (is_late AND weekday = 'friday') AS friday,
    count(*) FILTER (is_late AND weekday = 'saturday') AS saturday,
    count(*) FILTER (is_late AND weekday = 'sunday') AS sunday
FROM open_days
GROUP BY ROLLUP (state, city, postal_code)
HAVING count(*) > 0
