WITH texts AS (
    SELECT DISTINCT review_id, cool > 0 AS is_cool, text FROM reviews WHERE text IS NOT NULL AND cool IS NOT NULL
),
words AS (
    SELECT is_cool, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(text)), '[\p{L}\p{M}]+'))) AS word
    FROM texts
),
counts AS (
    SELECT word, count(*) FILTER (is_cool) AS cool_reviews, count(*) FILTER (NOT is_cool) AS other_reviews
    FROM words GROUP BY word
)
SELECT *, ((cool_reviews + 0.5) / ((SELECT count(*) FROM texts WHERE is_cool) - cool_reviews + 0.5))
    / ((other_reviews + 0.5) / ((SELECT count(*) FROM texts WHERE NOT is_cool) - other_reviews + 0.5)) AS odds_ratio
FROM counts
