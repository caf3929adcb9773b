-- Each observed mortgage rate, with the monthly payment per dollar of price at that rate.
SELECT observation_date, indicator_value AS rate,
       0.8 * (rate / 1200) / nullif(1 - (1 + rate / 1200) ** -360, 0) AS factor
FROM upsert_indicator_history
WHERE series_id = 'MORTGAGE30US'
