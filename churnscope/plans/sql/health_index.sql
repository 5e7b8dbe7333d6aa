-- uses: featured
SELECT customerID, CustomerHealthIndex FROM featured
