-- Once unreadable prices are set aside, only the checks on the national average price can still fail.
SELECT state, city, count(*) AS total_listings, round(avg(price), 2) AS avg_price,
       round(median(price), 2) AS median_price,
       ifnull(round(avg(price / sqft) FILTER (sqft <> 0), 2), 0) AS avg_price_per_sqft,
       round(avg(bedrooms), 1) AS avg_bedrooms, round(avg(sqft)) AS avg_sqft
FROM silver_listings
WHERE price IS NOT NULL AND state || city IS NOT NULL AND (SELECT national_avg_price FROM gold_market_overview) >= 1
GROUP BY ALL
