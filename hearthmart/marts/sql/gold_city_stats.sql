SELECT state, city, total_listings, avg_price, median_price, avg_price_per_sqft, avg_bedrooms, avg_sqft
FROM listing_figures
WHERE grain = 'state city' AND state IS NOT NULL AND city IS NOT NULL
