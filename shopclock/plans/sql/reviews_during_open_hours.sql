WITH written AS (
    SELECT business_id, make_timestamp(epoch_us(date)) AS utc, isodow(utc) - 1 AS day, strftime(utc, '%H:%M') AS t
    FROM reviews
)
SELECT state, city,
    count(*) AS review_rows,
    count(*) FILTER (is_whole AND opening <= t AND (closing > t OR closing < opening)) AS while_open,
    count(*) FILTER (schedule IS NULL) AS on_closed_day
FROM open_days JOIN written USING (business_id, day)
GROUP BY ALL
