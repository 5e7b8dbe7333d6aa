-- uses: featured
, members AS (
  SELECT customerID, y, unnest([
    {'f': 0, 'c': 'gender=' || gender}, {'f': 1, 'c': 'SeniorCitizen=' || SeniorCitizen}, {'f': 2, 'c': 'Partner=' || Partner},
    {'f': 3, 'c': 'Dependents=' || Dependents}, {'f': 4, 'c': 'PhoneService=' || PhoneService}, {'f': 5, 'c': 'MultipleLines=' || MultipleLines},
    {'f': 6, 'c': 'InternetService=' || InternetService}, {'f': 7, 'c': 'OnlineSecurity=' || OnlineSecurity},
    {'f': 8, 'c': 'OnlineBackup=' || OnlineBackup}, {'f': 9, 'c': 'DeviceProtection=' || DeviceProtection},
    {'f': 10, 'c': 'TechSupport=' || TechSupport}, {'f': 11, 'c': 'StreamingTV=' || StreamingTV}, {'f': 12, 'c': 'StreamingMovies=' || StreamingMovies},
    {'f': 13, 'c': 'Contract=' || Contract}, {'f': 14, 'c': 'PaperlessBilling=' || PaperlessBilling}, {'f': 15, 'c': 'PaymentMethod=' || PaymentMethod},
    {'f': 16, 'c': 'TenureBucket=' || TenureBucket}, {'f': 17, 'c': 'RevenueSegment=' || RevenueSegment}], recursive := true)
  FROM featured
), held AS (
  SELECT * FROM members WHERE c IS NOT NULL
), every AS (
  SELECT [c] AS p, count(*) AS n, sum(y) AS k FROM held GROUP BY ALL
  UNION ALL
  SELECT [a.c, b.c], count(*), sum(a.y) FROM held a JOIN held b ON b.customerID = a.customerID AND b.f > a.f GROUP BY a.c, b.c
  UNION ALL
  SELECT [a.c, b.c, d.c], count(*), sum(a.y) FROM held a JOIN held b ON b.customerID = a.customerID AND b.f > a.f
  JOIN held d ON d.customerID = a.customerID AND d.f > b.f GROUP BY a.c, b.c, d.c
), total AS (
  SELECT count(*) AS n, sum(y) AS k FROM featured
), enough AS (
  SELECT e.* FROM every e, total t WHERE 100 * e.n >= t.n AND e.k * t.n > t.k * e.n
), parts AS (
  SELECT p, n, k, unnest(CASE len(p) WHEN 1 THEN [] WHEN 2 THEN [[p[1]], [p[2]]] ELSE [[p[1], p[2]], [p[1], p[3]], [p[2], p[3]]] END) AS part FROM enough
), beaten AS (
  SELECT DISTINCT x.p FROM parts x JOIN every e ON e.p = x.part WHERE x.k * e.n <= e.k * x.n
)
SELECT array_to_string(e.p, ' AND ') AS pattern, len(e.p)::INT AS conditions, e.n::BIGINT AS rows, e.k::BIGINT AS churned,
       round_even(100.0 * e.k / e.n, 2) AS churn_pct, round_even((e.k / e.n) / (t.k / t.n), 2) AS index
FROM enough e, total t WHERE e.p NOT IN (SELECT p FROM beaten)
