-- Each address's price in a run and in the one before.
WITH this_run AS (
    SELECT run_id, state, city, street, price AS now FROM address_prices WHERE previous_run_id IS NOT NULL
), run_before AS (
    SELECT next_run_id AS run_id, state, city, street, price AS was FROM address_prices WHERE next_run_id IS NOT NULL
)
FROM this_run FULL JOIN run_before USING (run_id, state, city, street)
