WITH spelled AS (
    SELECT business_id, state, city,
        count(*) OVER (PARTITION BY state, city) AS alike,
        regexp_replace(trim(lower(nfc_normalize(city)), ' '), ' +', ' ', 'g') AS folded
    FROM businesses
),
renamed AS (
    SELECT business_id,
        if(folded = '', city, first(city) OVER (PARTITION BY state, folded ORDER BY alike DESC, city)) AS usual
    FROM spelled
)
SELECT state, usual AS city,
    count(DISTINCT [open_days.city]) AS spellings,
    count(*) FILTER (is_late AND weekday = 'monday') AS monday,
    count(*) FILTER (is_late AND weekday = 'tuesday') AS tuesday,
    count(*) FILTER (is_late AND weekday = 'wednesday') AS wednesday,
    count(*) FILTER (is_late AND weekday = 'thursday') AS thursday,
    count(*) FILTER (is_late AND weekday = 'friday') AS friday,
    count(*) FILTER (is_late AND weekday = 'saturday') AS saturday,
    count(*) FILTER (is_late AND weekday = 'sunday') AS sunday
FROM open_days JOIN renamed USING (business_id)
GROUP BY state, usual
