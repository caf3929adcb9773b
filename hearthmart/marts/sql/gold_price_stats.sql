SELECT state, total_listings, avg_price, avg_price_per_sqft, max_price, min_price,
       (SELECT current_mortgage_rate FROM pivoted_indicators) AS current_mortgage_rate,
       (SELECT current_case_shiller_index FROM pivoted_indicators) AS current_case_shiller_index
FROM listing_figures
WHERE grain = 'state' AND state IS NOT NULL
