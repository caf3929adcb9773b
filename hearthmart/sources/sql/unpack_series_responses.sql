WITH answers AS (
    SELECT response_id, series_id, try(json_extract(body, '$.observations[*]')) AS elements
    FROM series_responses
    WHERE status_code = 200
), items AS (
    SELECT response_id, series_id, unnest(range(len(elements)))::INTEGER AS obs_index, unnest(elements) AS item
    FROM answers
)
SELECT response_id, obs_index, series_id, item ->> 'date' AS date, item ->> 'value' AS value
FROM items
WHERE json_type(item) = 'OBJECT'
