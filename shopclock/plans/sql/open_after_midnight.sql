SELECT state, city,
    count(DISTINCT business_id) FILTER (today AND day = 0 OR tomorrow AND day = 6) AS monday,
    count(DISTINCT business_id) FILTER (today AND day = 1 OR tomorrow AND day = 0) AS tuesday,
    count(DISTINCT business_id) FILTER (today AND day = 2 OR tomorrow AND day = 1) AS wednesday,
    count(DISTINCT business_id) FILTER (today AND day = 3 OR tomorrow AND day = 2) AS thursday,
    count(DISTINCT business_id) FILTER (today AND day = 4 OR tomorrow AND day = 3) AS friday,
    count(DISTINCT business_id) FILTER (today AND day = 5 OR tomorrow AND day = 4) AS saturday,
    count(DISTINCT business_id) FILTER (today AND day = 6 OR tomorrow AND day = 5) AS sunday
FROM (
    SELECT *,
        close_min + if(close_min <= open_min, 1440, 0) AS ends,
        is_sound AND open_min <= 60 AND 60 < ends AS today,
        is_sound AND 1440 + 60 < ends AS tomorrow
    FROM open_days
)
GROUP BY ALL
