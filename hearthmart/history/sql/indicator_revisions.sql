SELECT series_id, count(*) AS observations, count(*) FILTER (revised) AS revised_observations,
       avg(revision) FILTER (revised AND isfinite(revision)) AS mean_revision,
       max(abs(revision)) FILTER (revised AND isfinite(revision)) AS largest_revision,
       min(observation_date) FILTER (revised) AS oldest_revised_date
FROM (SELECT *, indicator_value - original_value AS revision FROM upsert_indicator_history)
GROUP BY series_id
