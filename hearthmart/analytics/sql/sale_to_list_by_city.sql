WITH last_notices AS (
    SELECT * FROM listing_notices
    WHERE state || city || street IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY state, city, street ORDER BY reported_at DESC, notice_id DESC)
), sold AS (
    SELECT state, city, sale_price, if(isfinite(price) AND price > 0, price, NULL) AS asking
    FROM last_notices LEFT JOIN upsert_current_listings USING (state, city, street)
    WHERE lower(trim(status, ' ')) = 'sold' AND isfinite(sale_price) AND sale_price > 0
)
SELECT state, city, count(*) AS sales, median(sale_price) AS median_sale_price, count(asking) AS matched_sales,
       count(*) FILTER (sale_price > asking) AS above_asking, count(*) FILTER (sale_price < asking) AS below_asking,
       median(sale_price / asking) AS median_sale_to_list
FROM sold
GROUP BY state, city
