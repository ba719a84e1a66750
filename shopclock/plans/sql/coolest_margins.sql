SELECT state, city, postal_code, business_id, cool_count,
    lead(business_id) OVER best_first AS runner_up_id,
    cool_count - lead(cool_count, 1, 0) OVER best_first AS lead
FROM cool_listings
WHERE hours.sunday IS NULL
WINDOW best_first AS (PARTITION BY state, city, postal_code ORDER BY cool_count DESC, business_id)
QUALIFY row_number() OVER best_first = 1
