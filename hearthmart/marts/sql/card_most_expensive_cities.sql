SELECT city, state, avg_price, median_price, avg_price_per_sqft, total_listings,
       (row_number() OVER (ORDER BY avg_price DESC NULLS FIRST, state, city))::INTEGER AS sort_rank
FROM gold_city_stats
QUALIFY sort_rank <= 20
