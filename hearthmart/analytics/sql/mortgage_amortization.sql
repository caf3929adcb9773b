-- The balance is the present value of the payments still to come.
WITH years AS (
    SELECT state, city, median_price * (SELECT factor FROM payment_per_dollar) AS payment,
           (SELECT rate / 1200 FROM payment_per_dollar) AS r, unnest(range(1, 31))::INTEGER AS loan_year
    FROM gold_city_stats
    WHERE isfinite(median_price) AND median_price > 0
), balances AS (
    SELECT *, payment * (1 - (1 + r) ** (12 * loan_year - 372)) / r AS start_balance,
           payment * (1 - (1 + r) ** (12 * loan_year - 360)) / r AS end_balance
    FROM years
    WHERE isfinite(r) AND r > 0
)
SELECT state, city, loan_year, 12 * payment - start_balance + end_balance AS interest_paid,
       start_balance - end_balance AS principal_paid, end_balance
FROM balances
