SELECT state, city, street, price, bedrooms, bathrooms, sqft, acre_lot, min(run_id) AS first_run_id,
       max(run_id) AS last_run_id, count(DISTINCT run_id) AS runs, count(*) AS copies
FROM silver_listings
GROUP BY ALL
