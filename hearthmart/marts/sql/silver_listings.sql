-- The silver listings, with the bronze columns that reports need beside them.
SELECT b.run_id, b.state, b.city, b.street, b.zip_code, b.prev_sold_date,
       b.price AS raw_price,
       try(b.price::DOUBLE) AS price,
       try(round(b.bed::DOUBLE)::INTEGER) AS bedrooms,
       try(b.bath::DOUBLE) AS bathrooms,
       try(b.house_size::DOUBLE) AS sqft,
       try(b.acre_lot::DOUBLE) AS acre_lot,
       if(bedrooms IS NULL, 6, if(bedrooms BETWEEN 0 AND 4, bedrooms, 5)) AS segment,
       ['Studio', '1-Bed', '2-Bed', '3-Bed', '4-Bed', '5+ Bed', 'Unknown'][segment + 1] AS bedroom_segment,
       lpad(nullif(regexp_extract(b.zip_code, '^([0-9]{1,5})(\.0|-[0-9]{4})?$', 1), ''), 5, '0') AS zip5
FROM bronze_listings b
WHERE b.price IS NOT NULL
