-- uses: featured
SELECT customerID, TenureBucket, LoyaltySegment, RevenueSegment FROM featured
