WITH spellings AS (
    SELECT state, city, count(*) AS listings FROM silver_listings WHERE state || city IS NOT NULL GROUP BY ALL
), keyed AS (
    SELECT *, [lower(nfc_normalize(trim(regexp_replace(name, ' +', ' ', 'g'), ' '))) FOR name IN [state, city]] AS place
    FROM spellings
)
SELECT state, city, listings, first_value(state) OVER by_listings AS main_state,
       first_value(city) OVER by_listings AS main_city,
       (sum(listings) OVER (PARTITION BY place))::BIGINT AS place_listings
FROM keyed
WINDOW by_listings AS (PARTITION BY place ORDER BY listings DESC, state, city)
