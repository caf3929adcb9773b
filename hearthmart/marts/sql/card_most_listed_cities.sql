SELECT city, state, total_listings, avg_price, median_price, avg_bedrooms, avg_sqft,
       (row_number() OVER (ORDER BY total_listings DESC, state, city))::INTEGER AS sort_rank
FROM gold_city_stats
QUALIFY sort_rank <= 20
