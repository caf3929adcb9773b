WITH runs AS (
    SELECT run_id FROM bronze_listings UNION SELECT run_id FROM bronze_indicators
), newest AS (
    SELECT DISTINCT ON (r.run_id, series_id) r.run_id, series_id, indicator_value
    FROM runs r JOIN silver_observations o ON o.run_id <= r.run_id
    ORDER BY observation_date DESC NULLS LAST, o.run_id DESC, indicator_value DESC NULLS LAST
), figures AS (
    SELECT r.run_id, count(l.run_id) AS total_listings, count(DISTINCT l.state) AS total_states,
           count(DISTINCT l.city) AS total_cities, round(avg(l.price), 2) AS national_avg_price,
           round(median(l.price), 2) AS national_median_price,
           ifnull(round(avg(l.price / l.sqft) FILTER (l.sqft <> 0), 2), 0) AS national_avg_price_per_sqft
    FROM runs r LEFT JOIN silver_listings l ON l.run_id <= r.run_id
    GROUP BY ALL
)
SELECT f.*, rate.indicator_value AS current_mortgage_rate, price_index.indicator_value AS current_case_shiller_index
FROM figures f
LEFT JOIN newest rate ON rate.run_id = f.run_id AND rate.series_id = 'MORTGAGE30US'
LEFT JOIN newest price_index ON price_index.run_id = f.run_id AND price_index.series_id = 'CSUSHPINSA'
