WITH sold AS (
    SELECT run_id, state, city, street, price,
           try(regexp_extract(prev_sold_date, '^\s*(\d{4}(-\d\d?-|/\d\d?/)\d\d?)(\s|$)', 1)::DATE) AS sold_on
    FROM silver_listings
    WHERE sold_on IS NOT NULL
)
SELECT sold.*, rate AS rate_then, price_index AS index_then, newest / nullif(price_index, 0) AS index_growth
FROM sold
ASOF LEFT JOIN mortgage_history m ON sold_on >= m.observation_date
ASOF LEFT JOIN price_index_history i ON sold_on >= i.observation_date
