SELECT *,
    rank() OVER (PARTITION BY state, city ORDER BY cool_count DESC) AS city_rank,
    cool_count / nullif(sum(cool_count) OVER (PARTITION BY state, city), 0) AS cool_share
FROM (
    SELECT business_id, state, city, coalesce(cool_count, 0) AS cool_count
    FROM open_listings LEFT JOIN cool_totals USING (business_id)
)
