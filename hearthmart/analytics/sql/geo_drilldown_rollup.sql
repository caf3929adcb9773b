SELECT CASE WHEN grain = '' THEN 'nation'
            WHEN grain = 'state' AND state IS NOT NULL THEN 'state'
            WHEN grain = 'state city' AND state || city IS NOT NULL THEN 'city'
            WHEN grain = 'state city zip' AND state || city || zip5 IS NOT NULL THEN 'zip' END AS geo_level,
       state, city, zip5, total_listings, avg_price, median_price, avg_price_per_sqft
FROM listing_figures
WHERE geo_level IS NOT NULL
