WITH records AS (
    SELECT run_id, to_json([*COLUMNS(* EXCLUDE run_id)])::VARCHAR AS record, count(*) AS copies
    FROM bronze_listings
    GROUP BY ALL
), sizes AS (
    SELECT run_id, sum(copies)::BIGINT AS total_rows FROM records GROUP BY ALL
), shared AS (
    SELECT a.run_id, b.run_id AS earlier, sum(least(a.copies, b.copies))::BIGINT AS common
    FROM records a JOIN records b ON a.record = b.record AND b.run_id < a.run_id
    GROUP BY ALL
)
SELECT c.run_id, own.total_rows, c.previous_run_id,
       ifnull(max(common) FILTER (earlier = c.previous_run_id), 0) AS shared_rows,
       min(earlier) FILTER (common = own.total_rows AND common = other.total_rows) AS replay_of
FROM listing_runs c
JOIN sizes own ON own.run_id = c.run_id
LEFT JOIN shared ON shared.run_id = c.run_id
LEFT JOIN sizes other ON other.run_id = earlier
GROUP BY ALL
