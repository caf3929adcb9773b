WITH homes AS (
    FROM upsert_current_listings
    WHERE active AND bedrooms IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(sqft) AND sqft > 0
), nearest AS (
    SELECT a.state, a.city, a.street, a.price, a.sqft, b.street AS other_street, b.price / b.sqft AS unit_price,
           row_number() OVER (PARTITION BY a.state, a.city, a.street ORDER BY abs(a.sqft - b.sqft), b.street) AS place
    FROM homes a
    LEFT JOIN homes b ON a.state = b.state AND a.city = b.city AND a.bedrooms = b.bedrooms AND a.street <> b.street
    QUALIFY place <= 5
)
SELECT state, city, street, price, sqft, count(other_street)::INTEGER AS comparables,
       arg_min(other_street, place) AS nearest_street, sqft * avg(unit_price) AS estimated_price
FROM nearest
GROUP BY state, city, street, price, sqft
