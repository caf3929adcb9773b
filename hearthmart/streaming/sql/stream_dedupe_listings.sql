SELECT DISTINCT state, city, street, price, bedrooms, bathrooms, sqft, acre_lot FROM topic_listings
