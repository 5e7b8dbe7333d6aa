-- uses: featured
, r AS (SELECT round_even(coalesce(sum(TotalCharges), 0) * 100, 0) / 100 AS total_revenue,
               round_even(coalesce(sum(CASE WHEN y = 1 THEN TotalCharges END), 0) * 100, 0) / 100 AS churned_revenue,
               round_even(coalesce(sum(CASE WHEN y = 0 THEN TotalCharges END), 0) * 100, 0) / 100 AS active_revenue
        FROM featured)
SELECT *, CASE WHEN total_revenue > 0 THEN round_even(100.0 * churned_revenue / total_revenue * 100, 0) / 100 ELSE 0.0 END
          AS churned_pct FROM r
