-- uses: featured
SELECT customerID, ServiceCount, AvgMonthlySpend FROM featured
