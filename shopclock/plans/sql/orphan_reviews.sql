SELECT business_id, count(*) AS review_rows, coalesce(sum(cool) FILTER (cool > 0), 0)::BIGINT AS cool_count
FROM reviews ANTI JOIN businesses USING (business_id)
GROUP BY ALL
