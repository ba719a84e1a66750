SELECT state, city,
    row_number() OVER (PARTITION BY state, city ORDER BY cool_count DESC, business_id)::INT AS "position",
    business_id, cool_count
FROM cool_listings
QUALIFY "position" <= 3
