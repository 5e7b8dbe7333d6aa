-- uses: featured
SELECT customerID, SpendingCategory FROM featured
