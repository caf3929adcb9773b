SELECT state, city, total_listings, avg_price, median_price, avg_price_per_sqft, avg_bedrooms, avg_sqft, run_id
FROM listing_figures
WHERE run_id = (SELECT max(run_id) FROM bronze_listings) AND state IS NOT NULL AND city IS NOT NULL
