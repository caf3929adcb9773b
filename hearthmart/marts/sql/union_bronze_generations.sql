SELECT run_id, city, state, zip_code, price, bedrooms, bathrooms, sqft, acre_lot FROM silver_listings
UNION ALL
SELECT run_id, city, state, zip_code::VARCHAR, price, try(bed::INTEGER), bath, house_size, NULL
FROM bronze_listings_typed
WHERE price IS NOT NULL
