WITH offers AS (
    SELECT DISTINCT rate AS mortgage_rate, factor, unnest([1000, 2000, 3500]) AS monthly_budget
    FROM mortgage_history
    WHERE isfinite(rate) AND rate > 0
), prices AS (
    SELECT state, price, count(*) AS homes
    FROM silver_listings
    WHERE state IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL
), state_offers AS (
    SELECT state, unnest((SELECT list(offers) FROM offers), recursive := true) FROM (SELECT DISTINCT state FROM prices)
)
SELECT state, mortgage_rate, monthly_budget, sum(homes)::BIGINT AS listings,
       sum(if(price * factor < monthly_budget, homes, 0))::BIGINT AS affordable,
       affordable / listings AS affordable_share
FROM prices JOIN state_offers USING (state)
GROUP BY state, mortgage_rate, monthly_budget
