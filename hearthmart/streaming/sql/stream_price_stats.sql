SELECT state, count(*) AS total_listings, round(avg(price), 2) AS avg_price,
       ifnull(round(avg(price / sqft) FILTER (sqft <> 0), 2), 0) AS avg_price_per_sqft,
       max(price) AS max_price, min(price) AS min_price, max(sent_at) AS last_sent_at
FROM topic_listings
WHERE state IS NOT NULL
GROUP BY ALL
