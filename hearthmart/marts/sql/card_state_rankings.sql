SELECT state, avg_price, avg_price_per_sqft, total_listings, min_price, max_price,
       (rank() OVER (ORDER BY avg_price DESC NULLS FIRST))::INTEGER AS price_rank,
       (rank() OVER (ORDER BY avg_price_per_sqft DESC NULLS FIRST))::INTEGER AS price_per_sqft_rank,
       (rank() OVER (ORDER BY total_listings DESC NULLS FIRST))::INTEGER AS listings_rank,
       (rank() OVER (ORDER BY max_price DESC NULLS FIRST))::INTEGER AS range_rank
FROM gold_price_stats
