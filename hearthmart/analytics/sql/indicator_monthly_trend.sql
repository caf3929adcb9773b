WITH observed AS (
    SELECT series_id, date_trunc('month', observation_date)::DATE AS month_start, count(*) AS n,
           avg(indicator_value) AS mean
    FROM upsert_indicator_history
    GROUP BY ALL
), calendar AS (
    SELECT series_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM observed
    GROUP BY series_id
)
SELECT c.series_id, c.month_start, if(o.month_start = c.month_start, n, 0) AS observations, mean AS monthly_value,
       100 * (mean / nullif(lag(mean, 12) OVER (PARTITION BY c.series_id ORDER BY c.month_start), 0) - 1) AS yoy_pct
FROM calendar c ASOF JOIN observed o ON c.series_id = o.series_id AND c.month_start >= o.month_start
