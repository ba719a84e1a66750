WITH effective AS (
    SELECT *, to_json([to_json(is_deleted), to_json(is_open), to_json(hours)])::VARCHAR AS content
    FROM listing_versions
    QUALIFY row_number() OVER (PARTITION BY business_id, changed_at ORDER BY update_id DESC) = 1
),
turns AS (
    SELECT * FROM effective
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY business_id ORDER BY changed_at NULLS FIRST)
)
SELECT business_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY business_id ORDER BY changed_at NULLS FIRST) AS valid_to,
    is_open, hours
FROM turns
QUALIFY NOT is_deleted
