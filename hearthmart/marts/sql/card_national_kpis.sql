SELECT unnest(['total_listings', 'national_avg_price', 'national_median_price', 'current_mortgage_rate',
               'current_case_shiller_index', 'national_avg_price_per_sqft']) AS card,
       unnest([1, 2, 3, 4, 5, 6]) AS card_order,
       unnest([total_listings::DOUBLE, national_avg_price, national_median_price, current_mortgage_rate,
               current_case_shiller_index, national_avg_price_per_sqft]) AS amount
FROM gold_market_overview
