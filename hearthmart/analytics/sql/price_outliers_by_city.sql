SELECT run_id, state, city, street, price,
       quantile_cont(price, 0.25) OVER (PARTITION BY state, city) AS q1,
       quantile_cont(price, 0.75) OVER (PARTITION BY state, city) AS q3,
       CASE WHEN price < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN price > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM silver_listings
WHERE state || city IS NOT NULL AND isfinite(price)
QUALIFY side IS NOT NULL
