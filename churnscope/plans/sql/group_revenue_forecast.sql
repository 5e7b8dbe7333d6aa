-- uses: featured
, long AS (
  SELECT 'Contract' AS dimension, Contract AS value, y, MonthlyCharges, tenure FROM featured
  UNION ALL SELECT 'InternetService', InternetService, y, MonthlyCharges, tenure FROM featured
  UNION ALL SELECT 'PaymentMethod', PaymentMethod, y, MonthlyCharges, tenure FROM featured
), rates AS (
  SELECT dimension, value, count_if(y = 0) AS a, round_even(avg(MonthlyCharges), 2) AS arpu,
         CASE WHEN avg(tenure) > 0 THEN round_even(100 * (1 - pow(1 - avg(y), 1 / avg(tenure))), 4) / 100 ELSE 0 END AS m
  FROM long WHERE value IS NOT NULL GROUP BY dimension, value
)
SELECT dimension, value, h.horizon, h.months, round_even(a * arpu * (1 - pow(1 - m, h.months)), 0) AS revenue_loss,
       round_even(a * m * h.months, 0)::BIGINT AS customers_at_risk
FROM rates, (VALUES ('30_days', 1), ('90_days', 3), ('180_days', 6), ('365_days', 12)) h(horizon, months)
