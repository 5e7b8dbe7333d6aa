-- uses: featured
, held AS (
  UNPIVOT (SELECT customerID, y, Contract, InternetService, TenureBucket, coalesce(OnlineSecurity, '') AS OnlineSecurity,
                  coalesce(OnlineBackup, '') AS OnlineBackup, coalesce(DeviceProtection, '') AS DeviceProtection,
                  coalesce(TechSupport, '') AS TechSupport, coalesce(StreamingTV, '') AS StreamingTV,
                  coalesce(StreamingMovies, '') AS StreamingMovies FROM featured)
  ON OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies INTO NAME addon VALUE has
), drops AS (
  SELECT Contract, InternetService, TenureBucket, addon,
         100 * (avg(y) FILTER (has = 'No') - avg(y) FILTER (has = 'Yes')) AS reduction
  FROM held GROUP BY ALL HAVING count_if(has = 'No') >= 30 AND count_if(has = 'Yes') >= 30
), options AS (
  SELECT h.customerID, h.addon, d.reduction, max(d.reduction) OVER (PARTITION BY h.customerID) AS best,
         list_position(['OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV', 'StreamingMovies'], h.addon) AS place
  FROM held h LEFT JOIN drops d ON d.addon = h.addon AND d.reduction > 0.000001 AND d.Contract IS NOT DISTINCT FROM h.Contract
       AND d.InternetService IS NOT DISTINCT FROM h.InternetService AND d.TenureBucket IS NOT DISTINCT FROM h.TenureBucket
  WHERE h.y = 0 AND h.has = 'No'
)
SELECT customerID, arg_min(addon, place) FILTER (reduction >= best - 0.000001) AS offer,
       arg_min(reduction, place) FILTER (reduction >= best - 0.000001) AS reduction
FROM options GROUP BY customerID
