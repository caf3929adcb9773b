SELECT state, est_monthly_payment, affordability_tier,
       (rank() OVER (ORDER BY est_monthly_payment NULLS LAST))::INTEGER AS sort_rank
FROM gold_affordability
ORDER BY sort_rank
