-- uses: featured
, l AS (
  SELECT 'gender' AS factor, gender AS value, y FROM featured
  UNION ALL SELECT 'SeniorCitizen', SeniorCitizen, y FROM featured
  UNION ALL SELECT 'Partner', Partner, y FROM featured
  UNION ALL SELECT 'Dependents', Dependents, y FROM featured
  UNION ALL SELECT 'PhoneService', PhoneService, y FROM featured
  UNION ALL SELECT 'MultipleLines', MultipleLines, y FROM featured
  UNION ALL SELECT 'InternetService', InternetService, y FROM featured
  UNION ALL SELECT 'OnlineSecurity', OnlineSecurity, y FROM featured
  UNION ALL SELECT 'OnlineBackup', OnlineBackup, y FROM featured
  UNION ALL SELECT 'DeviceProtection', DeviceProtection, y FROM featured
  UNION ALL SELECT 'TechSupport', TechSupport, y FROM featured
  UNION ALL SELECT 'StreamingTV', StreamingTV, y FROM featured
  UNION ALL SELECT 'StreamingMovies', StreamingMovies, y FROM featured
  UNION ALL SELECT 'Contract', Contract, y FROM featured
  UNION ALL SELECT 'PaperlessBilling', PaperlessBilling, y FROM featured
  UNION ALL SELECT 'PaymentMethod', PaymentMethod, y FROM featured
), v AS (SELECT DISTINCT factor, value FROM l WHERE value IS NOT NULL)
SELECT v.factor, v.value, o.y, CAST(count(l.y) AS BIGINT) AS rows
FROM v CROSS JOIN (VALUES (0), (1)) o(y)
LEFT JOIN l ON l.factor = v.factor AND l.value = v.value AND l.y = o.y
GROUP BY v.factor, v.value, o.y
