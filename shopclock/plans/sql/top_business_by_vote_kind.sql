WITH totals AS (
    SELECT business_id, vote_kind, sum(votes)::BIGINT AS vote_count
    FROM reviews UNPIVOT (votes FOR vote_kind IN (cool, useful, funny))
    WHERE votes > 0
    GROUP BY ALL
)
SELECT state, city, postal_code, vote_kind,
    first(business_id ORDER BY vote_count DESC, business_id) AS business_id,
    max(vote_count) AS vote_count
FROM open_listings JOIN totals USING (business_id)
WHERE hours.sunday IS NULL
GROUP BY ALL
