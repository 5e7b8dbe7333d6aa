-- uses: featured
SELECT RevenueSegment, CAST(count(*) AS BIGINT) AS rows,
       round_even(coalesce(sum(TotalCharges), 0) * 100, 0) / 100 AS lifetime,
       round_even(coalesce(sum(CASE WHEN RiskCategory = 'High Risk' THEN MonthlyCharges END), 0) * 100, 0) / 100
         AS at_risk_monthly
FROM featured WHERE RevenueSegment IS NOT NULL GROUP BY RevenueSegment
