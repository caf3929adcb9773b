WITH gaps AS (
    SELECT sent_at, dataset, sent_at > lag(sent_at) OVER (ORDER BY sent_at) + INTERVAL 10 SECOND AS follows_gap
    FROM routed_messages
)
SELECT min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS messages,
       count(*) FILTER (dataset = 'listings') AS listing_records,
       count(*) FILTER (dataset = 'indicators') AS indicator_records
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (ORDER BY sent_at) AS burst FROM gaps)
GROUP BY burst
