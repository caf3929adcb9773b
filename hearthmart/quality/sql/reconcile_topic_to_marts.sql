SELECT m.sent_at::DATE AS sent_day, count(*) AS messages, count(m.reason) AS dropped,
       count(*) FILTER (m.dataset = 'listings') AS listing_records,
       count(*) FILTER (m.dataset = 'indicators') AS indicator_records,
       count(l.msg_offset) AS staged_listings, count(l.state) AS in_state_stats,
       count(l.state || l.city) AS in_city_stats, count(l.msg_offset) - count(l.price) AS unreadable_prices,
       count(o.msg_offset) AS staged_indicators
FROM routed_messages m
LEFT JOIN topic_listings l ON l.msg_offset = m.msg_offset
LEFT JOIN topic_observations o ON o.msg_offset = m.msg_offset
GROUP BY ALL
