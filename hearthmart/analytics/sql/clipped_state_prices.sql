WITH RECURSIVE passes AS (
    SELECT state, count(*) AS listings, list(price) AS prices, 0 AS rounds
    FROM silver_listings
    WHERE state IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY state
    UNION ALL
    SELECT state, listings, [p FOR p IN prices IF abs(ln(p) - mean) <= 3 * deviation + 1e-9] AS remaining, rounds + 1
    FROM (
        SELECT *, list_avg([ln(p) FOR p IN prices]) AS mean, list_stddev_pop([ln(p) FOR p IN prices]) AS deviation
        FROM passes
    )
    WHERE len(remaining) < len(prices)
)
SELECT DISTINCT ON (state) state, len(prices) AS kept, listings - kept AS removed, rounds,
       list_avg(prices) AS avg_price, list_min(prices) AS min_price, list_max(prices) AS max_price
FROM passes
ORDER BY rounds DESC
