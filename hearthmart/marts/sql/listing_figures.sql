-- Every figure of the marts at every grain at which one is reported. `grain` names the grouped columns.
SELECT concat_ws(' ', if(grouping(run_id) = 0, 'run', NULL), if(grouping(state) = 0, 'state', NULL),
                 if(grouping(city) = 0, 'city', NULL), if(grouping(zip5) = 0, 'zip', NULL),
                 if(grouping(segment) = 0, 'segment', NULL)) AS grain,
       run_id, state, city, zip5, segment, bedroom_segment,
       count(*) AS total_listings,
       min(price) AS min_price,
       max(price) AS max_price,
       round(median(price), 2) AS median_price,
       round(avg(price), 2) AS avg_price,
       ifnull(round(avg(price / sqft) FILTER (sqft <> 0), 2), 0) AS avg_price_per_sqft,
       round(avg(bedrooms), 1) AS avg_bedrooms,
       round(avg(sqft)) AS avg_sqft,
       round(avg(acre_lot), 3) AS avg_acre_lot
FROM silver_listings
GROUP BY GROUPING SETS (ROLLUP (state, city, zip5), (segment, bedroom_segment), (run_id, state, city))
