-- uses: featured
SELECT customerID, EngagementScore FROM featured
