WITH ranked AS (
    SELECT state, city, postal_code, weekday,
        quantile_disc(close_min + if(close_min < open_min, 1440, 0), [0.5, 0.95]) FILTER (is_whole) AS closings
    FROM open_days
    GROUP BY ALL
)
SELECT state, city, postal_code, p,
    max(closes) FILTER (weekday = 'monday') AS monday,
    max(closes) FILTER (weekday = 'tuesday') AS tuesday,
    max(closes) FILTER (weekday = 'wednesday') AS wednesday,
    max(closes) FILTER (weekday = 'thursday') AS thursday,
    max(closes) FILTER (weekday = 'friday') AS friday,
    max(closes) FILTER (weekday = 'saturday') AS saturday,
    max(closes) FILTER (weekday = 'sunday') AS sunday
FROM (SELECT *, unnest([0.5, 0.95])::DOUBLE AS p, unnest(closings) AS closes FROM ranked)
GROUP BY ALL
