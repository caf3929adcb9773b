SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stg_listings', 'price', 'not_null', (SELECT count(*) - count(price) FROM stg_listings)),
    ('stg_economic_indicators', 'series_id', 'not_null',
     (SELECT count(*) - count(series_id) FROM stg_economic_indicators)),
    ('gold_price_stats', 'state', 'not_null', (SELECT count(*) - count(state) FROM gold_price_stats)),
    ('gold_price_stats', 'state', 'unique', (SELECT count(*) FROM (
        SELECT state FROM gold_price_stats GROUP BY ALL HAVING count(state) > 1))),
    ('gold_city_stats', 'state', 'not_null', (SELECT count(*) - count(state) FROM gold_city_stats)),
    ('gold_city_stats', 'city', 'not_null', (SELECT count(*) - count(city) FROM gold_city_stats)),
    ('gold_city_stats', 'total_listings', 'not_null', (SELECT count(*) - count(total_listings) FROM gold_city_stats)),
    ('gold_property_segments', 'bedroom_segment', 'not_null',
     (SELECT count(*) - count(bedroom_segment) FROM gold_property_segments)),
    ('gold_property_segments', 'bedroom_segment', 'unique', (SELECT count(*) FROM (
        SELECT bedroom_segment FROM gold_property_segments GROUP BY ALL HAVING count(bedroom_segment) > 1))),
    ('gold_property_segments', 'total_listings', 'not_null',
     (SELECT count(*) - count(total_listings) FROM gold_property_segments)),
    ('gold_affordability', 'state', 'not_null', (SELECT count(*) - count(state) FROM gold_affordability)),
    ('gold_affordability', 'state', 'unique', (SELECT count(*) FROM (
        SELECT state FROM gold_affordability GROUP BY ALL HAVING count(state) > 1))),
    ('gold_affordability', 'affordability_tier', 'not_null',
     (SELECT count(*) - count(affordability_tier) FROM gold_affordability)),
    ('gold_market_overview', 'total_listings', 'not_null',
     (SELECT count(*) - count(total_listings) FROM gold_market_overview)),
    ('gold_market_overview', 'national_avg_price', 'not_null',
     (SELECT count(*) - count(national_avg_price) FROM gold_market_overview))
) AS tests(model, column_name, test_name, failures)
