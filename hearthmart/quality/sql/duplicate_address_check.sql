SELECT run_id, state, city, street, count(*) AS copies, count(DISTINCT price) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price
FROM silver_listings
WHERE state || city || street IS NOT NULL
GROUP BY ALL
HAVING copies > 1
