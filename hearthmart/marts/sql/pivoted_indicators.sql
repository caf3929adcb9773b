SELECT (SELECT indicator_value FROM latest_indicators WHERE series_id = 'MORTGAGE30US') AS current_mortgage_rate,
       (SELECT indicator_value FROM latest_indicators WHERE series_id = 'CSUSHPINSA') AS current_case_shiller_index
