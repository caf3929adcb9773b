SELECT state, city, (row_number() OVER (PARTITION BY state ORDER BY c.avg_price DESC, city))::INTEGER AS sort_rank,
       c.avg_price, c.total_listings, c.avg_price / nullif(s.avg_price, 0) AS price_to_state,
       c.total_listings / s.total_listings AS listing_share
FROM gold_city_stats c JOIN gold_price_stats s USING (state)
WHERE c.avg_price IS NOT NULL
QUALIFY sort_rank <= 20
