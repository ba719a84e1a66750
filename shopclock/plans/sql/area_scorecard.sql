SELECT state, city, postal_code,
    count(*) AS business_count,
    count(*) FILTER (hours.sunday IS NULL) AS no_sunday,
    count(*) FILTER (is_ever_late) AS open_late,
    open_late / business_count AS late_share,
    coalesce(sum(cool_count), 0)::BIGINT AS area_cool,
    first(business_id ORDER BY cool_count DESC, business_id) FILTER (cool_count > 0) AS coolest_id
FROM open_listings JOIN late_flags USING (business_id) LEFT JOIN cool_totals USING (business_id)
GROUP BY state, city, postal_code
