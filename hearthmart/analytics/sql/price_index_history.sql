-- Each observed value of the national price index, next to the newest.
SELECT observation_date, indicator_value AS price_index, arg_max(indicator_value, observation_date) OVER () AS newest
FROM upsert_indicator_history
WHERE series_id = 'CSUSHPINSA'
