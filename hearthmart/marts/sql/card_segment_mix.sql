SELECT unnest(['avg_price', 'total_listings', 'avg_sqft']) AS card, bedroom_segment,
       (row_number() OVER (ORDER BY segment_sort_order))::INTEGER AS bar_order,
       unnest([avg_price, total_listings::DOUBLE, avg_sqft]) AS amount
FROM gold_property_segments
