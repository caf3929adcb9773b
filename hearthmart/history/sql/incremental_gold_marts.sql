-- However the runs arrive, the result is that of a full rebuild.
FROM gold_city_stats
