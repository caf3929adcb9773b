SELECT total_listings,
       (SELECT count(DISTINCT state) FROM silver_listings) AS total_states,
       (SELECT count(DISTINCT city) FROM silver_listings) AS total_cities,
       avg_price AS national_avg_price,
       median_price AS national_median_price,
       avg_price_per_sqft AS national_avg_price_per_sqft,
       (SELECT current_mortgage_rate FROM pivoted_indicators) AS current_mortgage_rate,
       (SELECT current_case_shiller_index FROM pivoted_indicators) AS current_case_shiller_index
FROM listing_figures
WHERE grain = ''
