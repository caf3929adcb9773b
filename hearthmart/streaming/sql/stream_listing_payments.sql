SELECT msg_offset, state, city, price, payment AS est_monthly_payment,
       repeat('$', 4 - len([tier_limit FOR tier_limit IN [1000, 2000, 3500] IF payment < tier_limit]))
           AS affordability_tier,
       median_price AS city_median_price, price / nullif(median_price, 0) AS price_to_median
FROM (SELECT *, round(price * (SELECT factor FROM payment_per_dollar), 2) AS payment FROM topic_listings)
LEFT JOIN gold_city_stats USING (state, city)
