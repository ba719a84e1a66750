-- Terms that all the queries in the sql folders may use. The dialect is DuckDB's.
WITH
open_listings AS (
    SELECT * FROM businesses WHERE hours IS NOT NULL AND is_open <> 0
),
listing_versions AS (
    SELECT business_id, name, city, state, postal_code, is_open, hours, false AS is_deleted FROM businesses
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at) FROM business_updates
),
current_businesses AS (
    SELECT * FROM listing_versions
    QUALIFY NOT is_deleted
        AND row_number() OVER (PARTITION BY business_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
latest_recounts AS (
    SELECT * FROM vote_updates
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY counted_at DESC, update_id DESC) = 1
),
located AS (
    SELECT * FROM businesses WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
distances AS (
    SELECT a.business_id AS one_id, b.business_id AS other_id,
        2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS metres
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
),
-- Every listing with hours seven times: as first listed, and again with all updates applied.
raw_days AS (
    SELECT *,
        unnest(range(7)) AS day,
        unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']) AS weekday,
        unnest([hours.monday, hours.tuesday, hours.wednesday, hours.thursday, hours.friday,
            hours.saturday, hours.sunday]) AS schedule
    FROM (
        SELECT false AS is_updated, * FROM businesses
        UNION ALL BY NAME
        SELECT true AS is_updated, * FROM current_businesses
    )
    WHERE hours IS NOT NULL
),
parsed_days AS (
    SELECT *,
        regexp_extract(split_part(schedule, '-', 1), '^(\d\d?):(\d\d?):*$', ['h', 'm']) AS first_time,
        regexp_extract(split_part(schedule, '-', 2), '^(\d\d?):(\d\d?):*$', ['h', 'm']) AS second_time,
        lpad(nullif(first_time['h'], ''), 2, '0') || ':' || lpad(first_time['m'], 2, '0') AS opening,
        lpad(nullif(second_time['h'], ''), 2, '0') || ':' || lpad(second_time['m'], 2, '0') AS closing,
        opening[:2]::INT * 60 + opening[4:]::INT AS open_min,
        closing[:2]::INT * 60 + closing[4:]::INT AS close_min,
        opening || closing IS NOT NULL AND len(split(rtrim(schedule, '-'), '-')) = 2 AS is_whole,
        is_whole AND greatest(opening, closing) < '24' AND greatest(opening[4:], closing[4:]) < '60' AS is_sound,
        is_whole AND opening <= '21:00' AND (closing > '21:00' OR closing < opening) AS is_late
    FROM raw_days
),
open_days AS (
    SELECT * FROM parsed_days WHERE is_open <> 0 AND NOT is_updated
),
late_flags AS (
    SELECT business_id, bool_or(is_late) AS is_ever_late FROM open_days GROUP BY ALL
),
area_times AS (
    SELECT is_updated, kind, state, city, postal_code, p, weekday,
        list(clock ORDER BY clock NULLS LAST)[ceil(p * count(clock))::BIGINT] AS clock
    FROM (
        SELECT *, unnest([0.5, 0.95])::DOUBLE AS p
        FROM parsed_days UNPIVOT INCLUDE NULLS (clock FOR kind IN (opening, closing))
        WHERE is_open <> 0
    )
    GROUP BY is_updated, kind, state, city, postal_code, p, weekday
),
time_reports AS (
    SELECT is_updated, kind, state, city, postal_code, p,
        max(clock) FILTER (weekday = 'monday') AS monday,
        max(clock) FILTER (weekday = 'tuesday') AS tuesday,
        max(clock) FILTER (weekday = 'wednesday') AS wednesday,
        max(clock) FILTER (weekday = 'thursday') AS thursday,
        max(clock) FILTER (weekday = 'friday') AS friday,
        max(clock) FILTER (weekday = 'saturday') AS saturday,
        max(clock) FILTER (weekday = 'sunday') AS sunday
    FROM area_times
    GROUP BY ALL
),
late_reports AS (
    SELECT is_updated, state, city,
        count(*) FILTER (is_late AND weekday = 'monday') AS monday,
        count(*) FILTER (is_late AND weekday = 'tuesday') AS tuesday,
        count(*) FILTER (is_late AND weekday = 'wednesday') AS wednesday,
        count(*) FILTER (is_late AND weekday = 'thursday') AS thursday,
        count(*) FILTER (is_late AND weekday = 'friday') AS friday,
        count(*) FILTER (is_late AND weekday = 'saturday') AS saturday,
        count(*) FILTER (is_late AND weekday = 'sunday') AS sunday
    FROM parsed_days
    WHERE is_open <> 0
    GROUP BY ALL
),
listing_categories AS (
    SELECT DISTINCT business_id, trim(entry, ' ') AS category
    FROM (SELECT business_id, unnest(split(categories, ',')) AS entry FROM businesses)
    WHERE category <> ''
),
cool_totals AS (
    SELECT business_id, sum(cool)::BIGINT AS cool_count FROM reviews WHERE cool > 0 GROUP BY ALL
),
cool_listings AS (
    SELECT * FROM open_listings JOIN cool_totals USING (business_id)
),
sunday_winners AS (
    SELECT state, city, postal_code, business_id, cool_count
    FROM cool_listings
    WHERE hours.sunday IS NULL
    QUALIFY row_number() OVER (PARTITION BY state, city, postal_code ORDER BY cool_count DESC, business_id) = 1
)
