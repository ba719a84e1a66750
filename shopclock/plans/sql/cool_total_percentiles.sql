SELECT state, city,
    count(*) AS business_count,
    quantile_disc(cool_count, 0.5) AS cool_p50,
    quantile_disc(cool_count, 0.95) AS cool_p95
FROM cool_listings
GROUP BY ALL
