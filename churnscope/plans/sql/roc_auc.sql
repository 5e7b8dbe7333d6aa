WITH t AS (SELECT model, label, probability FROM model_scores WHERE split = 'test'),
pairs AS (
  SELECT p.model, sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5
                           ELSE 0.0 END) AS s, count(*) AS c
  FROM t p JOIN t n ON p.model = n.model AND p.label = 1 AND n.label = 0
  GROUP BY p.model
)
SELECT model, round_even(100.0 * s / c * 100, 0) / 100 AS auc FROM pairs
