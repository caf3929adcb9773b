SELECT * EXCLUDE (avg_bedrooms, avg_sqft, avg_acre_lot) FROM stacked_marts
