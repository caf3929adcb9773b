WITH mortgage AS (
    SELECT indicator_value AS rate, 0.8 * (rate / 1200) / nullif(1 - (1 + rate / 1200) ** -360, 0) AS factor
    FROM stream_latest_indicators
    WHERE series_id = 'MORTGAGE30US'
)
SELECT state, avg_price, (SELECT rate FROM mortgage) AS current_mortgage_rate, payment AS est_monthly_payment,
       repeat('$', 4 - len([tier_limit FOR tier_limit IN [1000, 2000, 3500] IF payment < tier_limit]))
           AS affordability_tier
FROM (SELECT *, round(avg_price * (SELECT factor FROM mortgage), 2) AS payment FROM stream_price_stats)
WHERE EXISTS (FROM mortgage)
