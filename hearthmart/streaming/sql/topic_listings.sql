-- The silver listings on the topic.
SELECT msg_offset, sent_at, record ->> 'state' AS state, record ->> 'city' AS city, record ->> 'street' AS street,
       try((record ->> 'price')::DOUBLE) AS price,
       try(round((record ->> 'bed')::DOUBLE)::INTEGER) AS bedrooms,
       try((record ->> 'bath')::DOUBLE) AS bathrooms,
       try((record ->> 'house_size')::DOUBLE) AS sqft,
       try((record ->> 'acre_lot')::DOUBLE) AS acre_lot
FROM routed_messages
WHERE dataset = 'listings' AND (record ->> 'price') IS NOT NULL
