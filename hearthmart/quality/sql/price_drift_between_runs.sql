WITH priced AS (
    FROM silver_listings JOIN listing_runs USING (run_id) WHERE state IS NOT NULL AND isfinite(price)
), samples AS (
    SELECT run_id, state, price, 1 AS is_new FROM priced WHERE previous_run_id IS NOT NULL
    UNION ALL
    SELECT next_run_id, state, price, 0 FROM priced WHERE next_run_id IS NOT NULL
), gaps AS (
    SELECT *, sum(is_new) OVER up_to / nullif(sum(is_new) OVER whole, 0)
              - sum(1 - is_new) OVER up_to / nullif(sum(1 - is_new) OVER whole, 0) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY run_id, state), up_to AS (PARTITION BY run_id, state ORDER BY price)
)
SELECT run_id, state, sum(is_new)::BIGINT AS listings, sum(1 - is_new)::BIGINT AS previous_listings,
       max(abs(gap)) AS max_cdf_gap
FROM gaps
GROUP BY ALL
