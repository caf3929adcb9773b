SELECT state, city, street, price, bedrooms, bathrooms, sqft, acre_lot,
       min(run_id) OVER (PARTITION BY state, city, street) AS first_run_id, run_id AS last_run_id,
       run_id = (SELECT max(run_id) FROM bronze_listings) AS active
FROM silver_listings
WHERE state || city || street IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY state, city, street
    ORDER BY run_id DESC, price DESC NULLS LAST, bedrooms DESC NULLS LAST, bathrooms DESC NULLS LAST,
             sqft DESC NULLS LAST, acre_lot DESC NULLS LAST
)
