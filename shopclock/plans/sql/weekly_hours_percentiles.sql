SELECT state, city, postal_code,
    count(*) AS business_count,
    quantile_disc(weekly, 0.5) AS minutes_p50,
    quantile_disc(weekly, 0.95) AS minutes_p95
FROM (
    SELECT business_id, state, city, postal_code, sum((close_min - open_min + 1440) % 1440)::INT AS weekly
    FROM open_days
    WHERE is_sound
    GROUP BY ALL
)
WHERE weekly > 0
GROUP BY ALL
