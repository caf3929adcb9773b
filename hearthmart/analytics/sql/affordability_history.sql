WITH dates AS (
    SELECT m.observation_date, rate, factor, price_index, newest
    FROM mortgage_history m ASOF LEFT JOIN price_index_history i ON m.observation_date >= i.observation_date
), state_dates AS (
    SELECT state, avg_price, unnest((SELECT list(dates) FROM dates), recursive := true)
    FROM gold_price_stats
    WHERE avg_price IS NOT NULL
)
SELECT state, observation_date, rate AS mortgage_rate, price_index,
       avg_price * price_index / nullif(newest, 0) AS indexed_price, indexed_price * factor AS monthly_payment
FROM state_dates
