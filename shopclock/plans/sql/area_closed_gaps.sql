WITH spans AS (
    SELECT state, city, postal_code, day * 1440 + open_min AS begins,
        begins + (close_min - open_min + 1440) % 1440 AS ends
    FROM open_days
    WHERE is_sound AND open_min <> close_min
),
covered AS (
    SELECT * FROM spans
    UNION SELECT state, city, postal_code, 0, ends - 10080 FROM spans WHERE ends > 10080
    UNION SELECT state, city, postal_code, 10080, 10080 FROM open_listings
)
SELECT state, city, postal_code, coalesce(max(ends) OVER earlier, 0)::INT AS gap_start, begins::INT AS gap_end
FROM covered
WINDOW earlier AS (
    PARTITION BY state, city, postal_code ORDER BY begins, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY gap_start < gap_end
