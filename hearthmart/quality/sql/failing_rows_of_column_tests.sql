SELECT 'stg_listings' AS model, 'price' AS column_name, run_id, state, city, street, NULL AS raw_date,
       raw_price AS raw_value
FROM silver_listings
WHERE price IS NULL
UNION ALL
SELECT 'stg_economic_indicators', 'series_id', run_id, NULL, NULL, NULL, raw_date, raw_value
FROM silver_observations
WHERE series_id IS NULL
