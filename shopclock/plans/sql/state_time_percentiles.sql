SELECT state, weekday, kind,
    count(*) AS time_count,
    quantile_disc(minute_of_day, 0.5) AS minutes_p50,
    quantile_disc(minute_of_day, 0.95) AS minutes_p95
FROM (SELECT state, weekday, open_min AS opening, close_min AS closing FROM open_days)
    UNPIVOT (minute_of_day FOR kind IN (opening, closing))
GROUP BY ALL
