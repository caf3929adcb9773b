SELECT DISTINCT ON (series_id) series_id, observation_date, indicator_value
FROM silver_observations
ORDER BY observation_date DESC NULLS LAST, run_id DESC, indicator_value DESC NULLS LAST
