SELECT affordability_tier, count(state) AS count FROM gold_affordability GROUP BY ALL ORDER BY ALL
