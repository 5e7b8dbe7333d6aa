-- uses: featured
SELECT customerID, RetentionScore, RiskCategory, ExpectedRemainingTenure, CLV_Estimate FROM featured
