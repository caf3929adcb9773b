-- Each address's greatest readable price in each run.
SELECT run_id, run_no, previous_run_id, next_run_id, state, city, street, max(price) AS price
FROM silver_listings JOIN listing_runs USING (run_id)
WHERE state || city || street IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
