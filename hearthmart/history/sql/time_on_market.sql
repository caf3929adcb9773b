WITH homes AS (
    SELECT state, active, (SELECT count(*) FROM listing_runs WHERE run_id BETWEEN first_run_id AND last_run_id) AS stay
    FROM upsert_current_listings
    WHERE first_run_id > (SELECT min(run_id) FROM listing_runs)
), stays AS (
    SELECT state, stay::INTEGER AS runs_listed, count(*) FILTER (NOT active) AS delisted,
           count(*) FILTER (active) AS still_listed,
           (SELECT count(*) FROM homes other WHERE other.state = h.state AND other.stay >= h.stay) AS watched
    FROM homes h
    GROUP BY state, stay
)
SELECT *, product(1 - delisted / watched) OVER (PARTITION BY state ORDER BY runs_listed) AS staying_share FROM stays
