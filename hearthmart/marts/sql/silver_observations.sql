-- The silver observations, with their run and raw text.
SELECT run_id, series_id, date AS raw_date, value AS raw_value,
       try(regexp_extract(date, '^\s*(\d{4}(-\d\d?-|/\d\d?/)\d\d?)(\s|$)', 1)::DATE) AS observation_date,
       try(value::DOUBLE) AS indicator_value
FROM bronze_indicators
WHERE date IS NOT NULL AND value <> '.'
