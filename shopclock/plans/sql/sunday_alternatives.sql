WITH kinds AS (
    SELECT business_id, hours.sunday IS NULL AS is_closed,
        [trim(entry, ' ') FOR entry IN split(categories, ',') IF trim(entry, ' ') <> ''] AS categories
    FROM open_listings
),
nearest AS (
    SELECT b.business_id, other_id AS alternative_id, metres AS distance_m
    FROM kinds b JOIN distances ON one_id = b.business_id JOIN kinds c ON other_id = c.business_id
    WHERE b.is_closed AND NOT c.is_closed AND metres <= 5000 AND list_has_any(b.categories, c.categories)
    QUALIFY row_number() OVER (PARTITION BY b.business_id ORDER BY round(metres, 6), other_id) = 1
)
SELECT business_id, alternative_id, distance_m FROM kinds LEFT JOIN nearest USING (business_id) WHERE is_closed
