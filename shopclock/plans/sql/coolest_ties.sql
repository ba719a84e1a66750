SELECT business_id, state, city, postal_code, cool_count,
    count(*) OVER equals AS tied,
    business_id = min(business_id) OVER equals AS chosen
FROM cool_listings
WHERE hours.sunday IS NULL
WINDOW equals AS (PARTITION BY state, city, postal_code, cool_count)
QUALIFY tied > 1 AND cool_count = max(cool_count) OVER (PARTITION BY state, city, postal_code)
