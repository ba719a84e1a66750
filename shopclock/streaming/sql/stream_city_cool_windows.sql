SELECT state, city,
    timezone('UTC', date_trunc('week', make_timestamp(epoch_us(date))) - to_weeks(weeks_back)) AS window_start,
    count(*) AS review_rows,
    coalesce(sum(cool) FILTER (cool > 0), 0)::BIGINT AS cool_count
FROM (SELECT state, city, date, cool, unnest([0, 1, 2, 3]) AS weeks_back
    FROM open_listings JOIN reviews USING (business_id))
WHERE date IS NOT NULL
GROUP BY ALL
