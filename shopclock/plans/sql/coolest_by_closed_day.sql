SELECT state, city, postal_code, weekday,
    first(business_id ORDER BY cool_count DESC, business_id) AS business_id,
    max(cool_count) AS cool_count
FROM open_days JOIN cool_totals USING (business_id)
WHERE schedule IS NULL
GROUP BY ALL
