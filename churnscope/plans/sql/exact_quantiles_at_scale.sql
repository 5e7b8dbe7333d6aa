-- uses: featured
, v AS (
  SELECT 'TotalCharges' AS col, y, TotalCharges AS v FROM featured UNION ALL SELECT 'CLV_Estimate', y, CLV_Estimate FROM featured
), groups AS (
  SELECT * FROM (VALUES ('TotalCharges'), ('CLV_Estimate')) c(col), (VALUES ('all'), ('churned'), ('active')) g(grp)
)
SELECT g.col AS "column", g.grp AS "group", count(v.v)::BIGINT AS rows, quantile_cont(v.v, 0.25) AS q25, quantile_cont(v.v, 0.5) AS median, quantile_cont(v.v, 0.75) AS q75
FROM groups g LEFT JOIN v ON v.col = g.col AND (g.grp = 'all' OR (g.grp = 'churned') = (v.y = 1)) GROUP BY g.col, g.grp
