SELECT DISTINCT ON (series_id) series_id, observation_date, indicator_value, msg_offset
FROM topic_observations
ORDER BY observation_date DESC NULLS LAST, sent_at DESC, msg_offset DESC
