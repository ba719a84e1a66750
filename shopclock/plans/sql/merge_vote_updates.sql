SELECT DISTINCT review_id, business_id,
    if(update_id IS NULL, reviews.useful, latest_recounts.useful) AS useful,
    if(update_id IS NULL, reviews.funny, latest_recounts.funny) AS funny,
    if(update_id IS NULL, reviews.cool, latest_recounts.cool) AS cool,
    counted_at
FROM reviews LEFT JOIN latest_recounts USING (review_id)
