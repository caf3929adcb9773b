WITH changes AS (
    SELECT run_id, state, if(isfinite(now) AND isfinite(was) AND now > 0 AND was > 0, ln(now) - ln(was), NULL) AS change
    FROM address_price_pairs
    UNION ALL
    SELECT run_id, state, NULL FROM address_prices WHERE run_no = 1
)
SELECT run_id, state, count(change) AS matched_homes, 100 * (exp(avg(change)) - 1) AS change_pct,
       100 * product(ifnull(exp(avg(change)), 1)) OVER runs AS price_index,
       100 * product(ifnull(exp(median(change)), 1)) OVER runs AS median_price_index
FROM changes
GROUP BY run_id, state
WINDOW runs AS (PARTITION BY state ORDER BY run_id)
