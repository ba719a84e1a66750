WITH spans AS (
    SELECT state, city, weekday, opening, closing, count(*) AS listings FROM open_days WHERE is_whole GROUP BY ALL
),
every_minute AS (
    SELECT *, unnest([printf('%02d:%02d', m // 60, m % 60) FOR m IN range(1440)]) AS t FROM spans
)
SELECT state, city, weekday, t AS peak_time, sum(listings)::BIGINT AS open_count
FROM every_minute
WHERE opening <= t AND (closing > t OR closing < opening)
GROUP BY state, city, weekday, t
QUALIFY row_number() OVER (PARTITION BY state, city, weekday ORDER BY open_count DESC, t) = 1
