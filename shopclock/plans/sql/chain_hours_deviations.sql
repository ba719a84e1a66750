SELECT business_id, weekday, name, padded AS schedule,
    first(padded) OVER (PARTITION BY name, weekday ORDER BY alike DESC, padded) AS usual_schedule,
    count(*) OVER (PARTITION BY name, weekday) AS branches
FROM (
    SELECT *, opening || '-' || closing AS padded,
        count(*) OVER (PARTITION BY name, weekday, opening, closing) AS alike
    FROM open_days
    WHERE is_whole AND name IS NOT NULL
)
QUALIFY padded <> usual_schedule
