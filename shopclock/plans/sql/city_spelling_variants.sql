SELECT state, city, business_count,
    first(city) OVER (PARTITION BY state, folded ORDER BY business_count DESC, city) AS usual_city
FROM (
    SELECT state, city, count(*) AS business_count,
        regexp_replace(trim(lower(nfc_normalize(city)), ' '), ' +', ' ', 'g') AS folded
    FROM businesses
    GROUP BY state, city
)
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY state, folded) > 1
