SELECT ['postal_code', 'city', 'state', 'all'][bit_count(grouping(state, city, postal_code)) + 1] AS level,
    state, city, postal_code, weekday,
    quantile_disc(opening, 0.5) AS opening_p50,
    quantile_disc(opening, 0.95) AS opening_p95,
    quantile_disc(closing, 0.5) AS closing_p50,
    quantile_disc(closing, 0.95) AS closing_p95
FROM open_days
GROUP BY weekday, ROLLUP (state, city, postal_code)
