WITH cleaned AS (
    -- The list holds the marks for a missing value.
    SELECT line_no,
           [if(list_contains(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                              '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], field),
               NULL, field) FOR field IN fields] AS f
    FROM split_csv_lines
    WHERE reason IS NULL
)
SELECT line_no, f[1] AS price, f[2] AS bed, f[3] AS bath, f[4] AS acre_lot, f[5] AS street, f[6] AS city,
       f[7] AS state, f[8] AS zip_code, f[9] AS house_size, f[10] AS prev_sold_date, f[11] AS remarks
FROM cleaned
