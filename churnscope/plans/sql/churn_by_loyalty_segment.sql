-- uses: featured
SELECT LoyaltySegment, CAST(count(*) AS BIGINT) AS total, CAST(sum(y) AS BIGINT) AS churned, avg(y) AS churn_rate,
       avg(MonthlyCharges) AS mean_monthly, avg(tenure) AS mean_tenure, avg(CLV_Estimate) AS mean_clv
FROM featured WHERE LoyaltySegment IS NOT NULL GROUP BY LoyaltySegment
