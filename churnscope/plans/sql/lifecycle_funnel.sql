-- uses: featured
, t(threshold) AS (VALUES (1), (6), (24), (48))
SELECT t.threshold, CAST(count(f.customerID) AS BIGINT) AS rows,
       round_even(100.0 * count(f.customerID) / (SELECT count(*) FROM featured) * 100, 0) / 100 AS pct
FROM t LEFT JOIN featured f ON f.tenure > t.threshold GROUP BY t.threshold
