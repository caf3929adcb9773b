WITH RECURSIVE streets AS (
    SELECT state, city, street, bedrooms, sqft,
           trim(regexp_replace(translate(lower(street), '.,', ''), ' +', ' ', 'g'), ' ') AS cleaned,
           nullif(regexp_extract(cleaned, '^[0-9]+'), '') AS number,
           [left(cleaned, i) || substr(cleaned, i + 2) FOR i IN range(length(cleaned))] AS shortened
    FROM upsert_current_listings
), links AS (
    SELECT state, city, a.street AS reached, b.street AS onward
    FROM streets a JOIN streets b USING (state, city, number)
    WHERE a.bedrooms IS NOT DISTINCT FROM b.bedrooms AND a.sqft IS NOT DISTINCT FROM b.sqft
      AND (list_contains(a.shortened, b.cleaned) OR list_contains(b.shortened, a.cleaned)
           OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)]))
), paths AS (
    SELECT state, city, street, street AS reached FROM streets
    UNION
    SELECT state, city, street, onward FROM paths JOIN links USING (state, city, reached)
)
SELECT state, city, street, min(reached) AS home_street, count(*) AS spellings FROM paths GROUP BY ALL
