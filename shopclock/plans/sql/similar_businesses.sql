WITH links AS (
    SELECT business_id, user_id, is_open, count(*) OVER (PARTITION BY business_id) AS reviewers
    FROM (SELECT DISTINCT business_id, user_id FROM reviews WHERE user_id IS NOT NULL)
    JOIN businesses USING (business_id)
),
pairs AS (
    SELECT a.business_id, b.business_id AS similar_id, count(*) AS shared_reviewers,
        count(*) / (a.reviewers + b.reviewers - count(*)) AS similarity
    FROM links a JOIN links b ON a.user_id = b.user_id AND a.business_id <> b.business_id AND b.is_open <> 0
    GROUP BY a.business_id, b.business_id, a.reviewers, b.reviewers HAVING count(*) >= 2
)
SELECT business_id,
    (row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, similar_id))::INT AS position,
    similar_id, shared_reviewers, similarity
FROM pairs QUALIFY position <= 5
