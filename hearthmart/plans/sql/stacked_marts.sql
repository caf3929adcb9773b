-- The rows of all five marts in one table.
SELECT mart, state, city, bedroom_segment, total_listings, avg_price, median_price, avg_price_per_sqft,
       avg_bedrooms, avg_sqft, avg_acre_lot, current_mortgage_rate, est_monthly_payment
FROM (
    SELECT 'gold_price_stats' AS mart, * FROM gold_price_stats
    UNION ALL BY NAME SELECT 'gold_city_stats' AS mart, * FROM gold_city_stats
    UNION ALL BY NAME SELECT 'gold_property_segments' AS mart, * FROM gold_property_segments
    UNION ALL BY NAME SELECT 'gold_affordability' AS mart, * FROM gold_affordability
    UNION ALL BY NAME
    SELECT 'gold_market_overview' AS mart, total_listings, current_mortgage_rate, COLUMNS('national_(.*)') AS '\1'
    FROM gold_market_overview
)
