SELECT series_id, observation_date,
       first(o.indicator_value ORDER BY run_id DESC, o.indicator_value DESC) AS indicator_value,
       first(o.indicator_value ORDER BY run_id, o.indicator_value DESC) AS original_value,
       min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(DISTINCT o.indicator_value) > 1 AS revised
FROM silver_observations o
WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND o.indicator_value IS NOT NULL
GROUP BY series_id, observation_date
