WITH paired AS (
    SELECT s.series_id, lag_months::INTEGER AS lag_months, r.monthly_value AS rate,
           if(rate IS NULL, NULL, s.yoy_pct) AS growth
    FROM indicator_monthly_trend s
    CROSS JOIN range(13) lags(lag_months)
    LEFT JOIN indicator_monthly_trend r
        ON r.series_id = 'MORTGAGE30US' AND r.month_start = s.month_start - to_months(lag_months::INTEGER)
        AND isfinite(r.monthly_value) AND s.observations > 0 AND isfinite(s.yoy_pct)
    WHERE s.series_id <> 'MORTGAGE30US'
), fitted AS (
    SELECT series_id, lag_months, count(rate) AS pairs, corr(growth, rate) AS r, regr_slope(growth, rate) AS slope,
           pairs >= 3 AND max(rate) - min(rate) >= 1e-6 AND max(growth) - min(growth) >= 1e-6 AS is_telling
    FROM paired
    GROUP BY series_id, lag_months
)
SELECT series_id, lag_months, pairs, if(is_telling, r, NULL) AS correlation,
       if(is_telling, slope, NULL) AS growth_per_rate_point
FROM fitted
