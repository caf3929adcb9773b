WITH cells AS (
    SELECT run_id, column_name, text, column_name NOT IN ('city', 'state', 'zip_code') AS is_numeric,
           CASE WHEN column_name = 'bed' THEN try(round(text::DOUBLE)::INTEGER)
                WHEN is_numeric THEN try(text::DOUBLE) END AS number
    FROM bronze_listings
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (city, state, zip_code, price, bed, bath, house_size, acre_lot))
)
SELECT run_id, column_name, count(*) AS total_rows, count(*) - count(text) AS null_rows,
       count(DISTINCT text) AS distinct_values, count(text) FILTER (is_numeric AND number IS NULL) AS unreadable_rows,
       min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY ALL
