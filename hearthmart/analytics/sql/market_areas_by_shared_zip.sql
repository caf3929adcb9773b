WITH RECURSIVE cities AS (
    SELECT state, city, count(*) AS listings FROM silver_listings WHERE state || city IS NOT NULL GROUP BY ALL
), zips AS (
    SELECT DISTINCT state, city, zip5 FROM silver_listings WHERE city IS NOT NULL
), links AS (
    SELECT DISTINCT state, a.city AS reached, b.city AS onward FROM zips a JOIN zips b USING (state, zip5)
), paths AS (
    SELECT state, city, city AS reached FROM cities
    UNION
    SELECT state, city, onward FROM paths JOIN links USING (state, reached)
)
SELECT p.state, p.city, min(reached) AS area_city, count(*) AS area_cities, sum(listings)::BIGINT AS area_listings
FROM paths p JOIN cities c ON c.state = p.state AND c.city = p.reached
GROUP BY ALL
