-- Each content line of the listings CSV with its unquoted fields and its reason for rejection, if any.
WITH cut AS (
    SELECT line_no, line, regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*|),') AS pieces
    FROM listing_csv_lines
    WHERE trim(line, ' ') <> ''
      AND line <> 'price,bed,bath,acre_lot,street,city,state,zip_code,house_size,prev_sold_date,remarks'
)
SELECT line_no, line,
       [if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]) FOR piece IN pieces] AS fields,
       CASE WHEN array_to_string(pieces, '') <> line || ',' THEN 'unclosed_quote'
            WHEN len(pieces) > 11 THEN 'too_many_fields' END AS reason
FROM cut
