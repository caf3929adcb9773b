WITH nation AS (
    SELECT bedroom_segment, median(price) AS national_median_price FROM silver_listings GROUP BY ALL
), states AS (
    SELECT state, bedroom_segment, count(*) AS total_listings, median(price) AS median_price
    FROM silver_listings
    WHERE state IS NOT NULL
    GROUP BY ALL
)
SELECT state, bedroom_segment, total_listings,
       total_listings / sum(total_listings) OVER (PARTITION BY state) AS share_of_state,
       median_price, national_median_price, median_price / nullif(national_median_price, 0) AS price_to_national
FROM states JOIN nation USING (bedroom_segment)
