SELECT run_id, state, count(*) - count(was) AS added, count(*) - count(now) AS removed,
       count(*) FILTER (now < was) AS price_cuts, count(*) FILTER (now > was) AS price_rises,
       count(*) FILTER (now = was) AS unchanged,
       avg(100 * (was - now) / was) FILTER (now < was AND was > 0) AS avg_cut_pct
FROM address_price_pairs
GROUP BY ALL
