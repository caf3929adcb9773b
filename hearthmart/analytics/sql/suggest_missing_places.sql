WITH places AS (
    SELECT state, city, zip5, count(*) AS listings FROM silver_listings GROUP BY ALL
)
SELECT p.*, c.state AS likely_state, c.city AS likely_city,
       c.listings / sum(c.listings) OVER (PARTITION BY p.state, p.city, p.zip5) AS vote_share
FROM places p
LEFT JOIN places c ON c.zip5 = p.zip5 AND c.state = ifnull(p.state, c.state) AND c.city = ifnull(p.city, c.city)
WHERE p.state || p.city IS NULL
QUALIFY 1 = row_number() OVER (PARTITION BY p.state, p.city, p.zip5 ORDER BY c.listings DESC, c.state, c.city)
