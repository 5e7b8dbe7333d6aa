-- uses: featured
SELECT 'early' AS phase, CAST(count(*) AS BIGINT) AS rows, avg(y) AS churn_rate FROM featured WHERE tenure <= 6
UNION ALL SELECT 'mid', CAST(count(*) AS BIGINT), avg(y) FROM featured WHERE tenure BETWEEN 7 AND 24
UNION ALL SELECT 'late', CAST(count(*) AS BIGINT), avg(y) FROM featured WHERE tenure > 48
