SELECT state, city, count(*) AS homes,
       if(count(DISTINCT sqft) > 1, regr_intercept(price, sqft), NULL) AS base_price,
       if(count(DISTINCT sqft) > 1, regr_slope(price, sqft), NULL) AS price_per_extra_sqft,
       if(count(DISTINCT sqft) > 1 AND count(DISTINCT price) > 1, regr_r2(price, sqft), NULL) AS r_squared
FROM upsert_current_listings
WHERE isfinite(price) AND price > 0 AND isfinite(sqft) AND sqft > 0
GROUP BY ALL
