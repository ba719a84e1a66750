SELECT business_id,
    count(*) AS review_rows,
    coalesce(sum(cool) FILTER (cool > 0), 0)::BIGINT AS cool_count,
    coalesce(sum(useful) FILTER (useful > 0), 0)::BIGINT AS useful_count,
    coalesce(sum(funny) FILTER (funny > 0), 0)::BIGINT AS funny_count
FROM reviews
GROUP BY ALL
