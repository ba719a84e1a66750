SELECT category, weekday,
    count(*) AS business_count,
    count(*) FILTER (is_late) AS open_late,
    quantile_disc(opening, 0.5) AS median_opening,
    quantile_disc(closing, 0.5) AS median_closing
FROM open_days JOIN listing_categories USING (business_id)
WHERE is_whole
GROUP BY ALL
