SELECT msg_offset, dataset, record ->> 'state' AS state, record ->> 'city' AS city, record ->> 'street' AS street,
       try((record ->> 'price')::DOUBLE) AS price
FROM routed_messages
WHERE dataset = 'listings'
UNION ALL BY NAME
SELECT msg_offset, dataset, doc ->> 'series_id' AS series_id, record ->> 'date' AS date, record ->> 'value' AS value
FROM routed_messages
WHERE dataset = 'indicators'
