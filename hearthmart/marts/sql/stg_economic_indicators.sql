SELECT observation_date, indicator_value, series_id FROM silver_observations
