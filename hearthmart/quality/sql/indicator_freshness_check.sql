WITH attendance AS (
    SELECT series_id, max(run_id) AS last_run_id,
           (SELECT count(DISTINCT run_id) FROM bronze_indicators) - count(DISTINCT run_id) AS runs_missed
    FROM bronze_indicators
    WHERE series_id IS NOT NULL
    GROUP BY series_id
), dates AS (
    SELECT series_id, observation_date,
           observation_date - lag(observation_date) OVER (PARTITION BY series_id ORDER BY observation_date) AS gap
    FROM upsert_indicator_history
)
SELECT series_id, last_run_id, runs_missed, count(observation_date) AS observed_dates,
       max(observation_date) AS newest_date, (max(newest_date) OVER () - newest_date)::INTEGER AS days_behind,
       max(gap)::INTEGER AS longest_gap_days
FROM attendance LEFT JOIN dates USING (series_id)
GROUP BY series_id, last_run_id, runs_missed
