SELECT bedroom_segment, segment AS segment_sort_order, total_listings, avg_price, avg_price_per_sqft, avg_sqft,
       avg_acre_lot
FROM listing_figures
WHERE grain = 'segment'
ORDER BY segment
