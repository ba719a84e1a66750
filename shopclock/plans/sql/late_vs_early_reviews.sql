SELECT state, city, is_ever_late AS open_late,
    count(DISTINCT business_id) AS business_count,
    count(review_id) AS review_rows,
    avg(reviews.stars) FILTER (reviews.stars BETWEEN 1 AND 5) AS mean_stars,
    coalesce(sum(cool) FILTER (cool > 0), 0) / nullif(review_rows, 0) AS cool_per_review
FROM open_listings JOIN late_flags USING (business_id) LEFT JOIN reviews USING (business_id)
GROUP BY state, city, is_ever_late
