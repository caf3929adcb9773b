-- What is exact in `source_mix`: sizes and targets, found by resharing the excess until no source is over.
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), weighed AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized
    GROUP BY source
), turns AS (
    SELECT 0 AS turn, *, weight * sum(source_size) OVER () / sum(weight) OVER () AS target FROM weighed
    UNION ALL
    SELECT turn + 1, source, source_size, weight,
           if(is_full, 3 * source_size, target + weight * excess / sum(weight) FILTER (NOT is_full) OVER ())
    FROM (
        SELECT *, target >= 3 * source_size AS is_full, sum(greatest(target - 3 * source_size, 0)) OVER () AS excess
        FROM turns
    )
    WHERE excess > 0
)
SELECT doc_id, size, source_size, target
FROM sized d JOIN turns t ON t.source IS NOT DISTINCT FROM d.source
WHERE turn = (SELECT max(turn) FROM turns)
