WITH marked AS (
    SELECT *,
        (ltrim(state, ' ') <> '' AND ltrim(city, ' ') <> '' AND ltrim(postal_code, ' ') <> '') IS TRUE AS is_complete
    FROM businesses
),
donations AS (
    SELECT b.business_id, d.business_id AS donor_id, d.state, d.city, d.postal_code, metres
    FROM marked b JOIN distances ON one_id = b.business_id JOIN marked d ON other_id = d.business_id
    WHERE NOT b.is_complete AND d.is_complete AND metres <= 1000
    QUALIFY row_number() OVER (PARTITION BY b.business_id ORDER BY round(metres, 6), d.business_id) = 1
)
SELECT business_id,
    if(ltrim(b.state, ' ') <> '', b.state, coalesce(d.state, b.state)) AS state,
    if(ltrim(b.city, ' ') <> '', b.city, coalesce(d.city, b.city)) AS city,
    if(ltrim(b.postal_code, ' ') <> '', b.postal_code, coalesce(d.postal_code, b.postal_code)) AS postal_code,
    CASE WHEN is_complete THEN 'complete' WHEN donor_id IS NULL THEN 'unresolved' ELSE 'repaired' END AS status,
    donor_id, metres AS distance_m
FROM marked b LEFT JOIN donations d USING (business_id)
