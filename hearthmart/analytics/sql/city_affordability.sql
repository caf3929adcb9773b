WITH payments AS (
    SELECT state, city, round(price * (SELECT factor FROM payment_per_dollar), 2) AS payment
    FROM silver_listings
    WHERE state || city IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT state, city, count(*) AS listings, median(payment) AS median_payment,
       count(*) FILTER (payment < 1000) AS tier_1, count(*) FILTER (payment >= 1000 AND payment < 2000) AS tier_2,
       count(*) FILTER (payment >= 2000 AND payment < 3500) AS tier_3, count(*) FILTER (payment >= 3500) AS tier_4
FROM payments
WHERE payment IS NOT NULL
GROUP BY ALL
