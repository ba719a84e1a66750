WITH winners AS (
    SELECT state, city, year(make_timestamp(epoch_us(date)))::INT AS review_year, business_id,
        sum(cool)::BIGINT AS cool_count
    FROM open_listings JOIN reviews USING (business_id)
    WHERE cool > 0 AND date IS NOT NULL
    GROUP BY state, city, review_year, business_id
    QUALIFY row_number() OVER (PARTITION BY state, city, review_year ORDER BY cool_count DESC, business_id) = 1
)
SELECT *,
    coalesce(lag(business_id) OVER city_years = business_id
        AND lag(review_year) OVER city_years = review_year - 1, false) AS kept_title
FROM winners
WINDOW city_years AS (PARTITION BY state, city ORDER BY review_year)
