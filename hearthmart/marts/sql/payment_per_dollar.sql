-- The monthly payment per dollar of price at the current rate, as the annuity of an 80% loan over 360 months.
SELECT indicator_value AS rate, 0.8 * (rate / 1200) / nullif(1 - (1 + rate / 1200) ** -360, 0) AS factor
FROM latest_indicators
WHERE series_id = 'MORTGAGE30US'
