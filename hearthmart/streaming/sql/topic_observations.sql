-- The silver observations on the topic.
SELECT msg_offset, sent_at, doc ->> 'series_id' AS series_id,
       try(regexp_extract(record ->> 'date', '^\s*(\d{4}(-\d\d?-|/\d\d?/)\d\d?)(\s|$)', 1)::DATE) AS observation_date,
       try((record ->> 'value')::DOUBLE) AS indicator_value
FROM routed_messages
WHERE dataset = 'indicators' AND (record ->> 'date') IS NOT NULL AND (record ->> 'value') <> '.'
