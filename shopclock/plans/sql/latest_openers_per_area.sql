SELECT business_id, weekday, state, city, postal_code, opening,
    quantile_disc(opening, 0.5) OVER area AS area_p50,
    quantile_disc(opening, 0.95) OVER area AS area_p95
FROM open_days
WINDOW area AS (PARTITION BY state, city, postal_code, weekday)
QUALIFY opening >= area_p95 AND opening > area_p50
