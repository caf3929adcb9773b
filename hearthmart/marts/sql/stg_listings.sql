SELECT city, state, zip_code, price, bedrooms, bathrooms, sqft, acre_lot FROM silver_listings
