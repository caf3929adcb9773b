SELECT date_trunc('minute', sent_at) AS window_start,
       count(*) FILTER (dataset = 'listings') AS listing_records,
       count(*) FILTER (dataset = 'indicators') AS indicator_records,
       count(reason) AS dropped,
       sum(ifnull(n_bytes, 0))::BIGINT AS total_bytes
FROM routed_messages
GROUP BY ALL
