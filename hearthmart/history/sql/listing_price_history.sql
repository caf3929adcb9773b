WITH stretches AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY state, city, street, price ORDER BY run_no) AS stretch
    FROM address_prices
)
SELECT state, city, street,
       (row_number() OVER (PARTITION BY state, city, street ORDER BY min(run_no)))::INTEGER AS period_no,
       price, min(run_id) AS valid_from, last(next_run_id ORDER BY run_no) AS valid_to, count(*) AS runs
FROM stretches
GROUP BY state, city, street, price, stretch
