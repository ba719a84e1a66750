WITH new_totals AS (
    SELECT business_id, sum(votes)::BIGINT AS cool_count
    FROM (
        SELECT business_id, if(update_id IS NULL, reviews.cool, latest_recounts.cool) AS votes
        FROM reviews LEFT JOIN latest_recounts USING (review_id)
    )
    WHERE votes > 0
    GROUP BY ALL
),
new_winners AS (
    SELECT state, city, postal_code, business_id, cool_count
    FROM current_businesses JOIN new_totals USING (business_id)
    WHERE is_open <> 0 AND hours IS NOT NULL AND hours.sunday IS NULL
    QUALIFY row_number() OVER (PARTITION BY state, city, postal_code ORDER BY cool_count DESC, business_id) = 1
)
SELECT state, city, postal_code,
    max(business_id) FILTER (is_old) AS old_business_id,
    max(cool_count) FILTER (is_old) AS old_cool_count,
    max(business_id) FILTER (NOT is_old) AS new_business_id,
    max(cool_count) FILTER (NOT is_old) AS new_cool_count
FROM (SELECT true AS is_old, * FROM sunday_winners UNION ALL SELECT false, * FROM new_winners)
GROUP BY state, city, postal_code
HAVING old_business_id IS DISTINCT FROM new_business_id
