WITH scores AS (
    SELECT model, run_date, label, CASE WHEN isfinite(probability) AND probability BETWEEN 0 AND 1 THEN probability END AS p FROM score_history
), runs AS (
    SELECT model, run_date, lag(run_date) OVER (PARTITION BY model ORDER BY run_date) AS previous_run, n, valid, mean
    FROM (SELECT model, run_date, count(*) AS n, count(p) AS valid, avg(p) AS mean FROM scores GROUP BY ALL)
), ranked AS (
    SELECT model, run_date, label, rank() OVER w + (count(*) OVER (PARTITION BY model, run_date, p) - 1) / 2.0 AS r
    FROM scores WHERE p IS NOT NULL AND label IN (0, 1) WINDOW w AS (PARTITION BY model, run_date ORDER BY p)
), aucs AS (
    SELECT model, run_date, round(100 * (sum(r) FILTER (label = 1) - a * (a + 1) / 2.0) / (a * b), 2) AS auc
    FROM (SELECT *, count(*) FILTER (label = 1) OVER w AS a, count(*) FILTER (label = 0) OVER w AS b
          FROM ranked WINDOW w AS (PARTITION BY model, run_date))
    WHERE a > 0 AND b > 0 GROUP BY model, run_date, a, b
), points AS (
    SELECT DISTINCT r.model, r.run_date, r.previous_run, s.p
    FROM runs r JOIN scores s ON s.model = r.model AND s.run_date IN (r.run_date, r.previous_run) AND s.p IS NOT NULL
), shares AS (
    SELECT model, run_date, p, count(*) AS n, sum(count(*)) OVER (PARTITION BY model, run_date ORDER BY p) / sum(count(*)) OVER (PARTITION BY model, run_date) AS share
    FROM scores WHERE p IS NOT NULL GROUP BY model, run_date, p
), gaps AS (
    SELECT x.model, x.run_date, max(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) AS ks
    FROM points x
    ASOF LEFT JOIN shares a ON a.model = x.model AND a.run_date = x.run_date AND x.p >= a.p
    ASOF LEFT JOIN shares b ON b.model = x.model AND b.run_date = x.previous_run AND x.p >= b.p
    GROUP BY x.model, x.run_date
)
SELECT r.model, r.run_date, r.previous_run, r.n AS rows, r.n - r.valid AS invalid_rows, round(r.mean, 4) AS mean_probability, a.auc,
       round(a.auc - b.auc, 2) AS auc_change,
       CASE WHEN r.valid > 0 AND q.valid > 0 THEN round(g.ks, 4) END AS ks
FROM runs r LEFT JOIN aucs a ON a.model = r.model AND a.run_date = r.run_date
LEFT JOIN aucs b ON b.model = r.model AND b.run_date = r.previous_run
LEFT JOIN runs q ON q.model = r.model AND q.run_date = r.previous_run
LEFT JOIN gaps g ON g.model = r.model AND g.run_date = r.run_date
