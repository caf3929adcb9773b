SELECT msg_offset, sent_at, state, city, street,
       lag(price) OVER (PARTITION BY state, city, street ORDER BY sent_at, msg_offset) AS old_price,
       price AS new_price, 100 * (price - old_price) / nullif(old_price, 0) AS change_pct
FROM topic_listings
WHERE state || city || street IS NOT NULL AND isfinite(price)
QUALIFY price <> old_price
