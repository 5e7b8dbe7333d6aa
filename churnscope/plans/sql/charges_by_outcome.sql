-- uses: featured
SELECT 'churned' AS outcome, CAST(count(*) AS BIGINT) AS rows, avg(MonthlyCharges) AS mean_monthly,
       avg(TotalCharges) AS mean_total FROM featured WHERE y = 1
UNION ALL SELECT 'active', CAST(count(*) AS BIGINT), avg(MonthlyCharges), avg(TotalCharges) FROM featured WHERE y = 0
