-- Every message of the topic with its reason for being dropped, or else its dataset and JSON record.
WITH parsed AS (
    SELECT msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at, octet_length(value)::INTEGER AS n_bytes,
           try(decode(value)) AS text, if(json_valid(text), text, NULL)::JSON AS doc, doc ->> 'source' AS source
    FROM topic_messages
)
SELECT msg_offset, sent_at, n_bytes, doc,
       CASE WHEN n_bytes IS NULL THEN 'no_value'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN len(json_keys(doc)) = 0 THEN 'empty_object'
            WHEN source = 'api' AND json_type(doc, '$.payload') <> 'OBJECT' THEN 'bad_api_payload' END AS reason,
       CASE WHEN reason IS NULL THEN if(source = 'api', 'indicators', 'listings') END AS dataset,
       CASE WHEN reason IS NULL THEN if(source IN ('dataset', 'api'), json_extract(doc, '$.payload'), doc) END AS record
FROM parsed
