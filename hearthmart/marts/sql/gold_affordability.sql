SELECT state, avg_price, current_mortgage_rate, payment AS est_monthly_payment,
       repeat('$', 4 - len([tier_limit FOR tier_limit IN [1000, 2000, 3500] IF payment < tier_limit]))
           AS affordability_tier
FROM (SELECT *, round(avg_price * (SELECT factor FROM payment_per_dollar), 2) AS payment FROM gold_price_stats)
WHERE EXISTS (FROM payment_per_dollar)
ORDER BY payment NULLS LAST
