SELECT state, city, category,
    first(business_id ORDER BY cool_count DESC, business_id) AS business_id,
    max(cool_count) AS cool_count,
    count(*) AS competitors
FROM cool_listings JOIN listing_categories USING (business_id)
GROUP BY ALL
