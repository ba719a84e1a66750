SELECT business_id, count(*) AS cool_reviews, sum(cool)::BIGINT AS cool_count, max(date) AS last_cool_at
FROM (SELECT DISTINCT ON (review_id) business_id, cool, date FROM reviews)
WHERE cool > 0 AND business_id IS NOT NULL
GROUP BY ALL
