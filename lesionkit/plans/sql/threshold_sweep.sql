-- Counts, precision and recall per run at each fine-grid point with a predicted positive.
WITH va AS (VIEW_AVERAGE),
grid AS (SELECT CAST(k AS DOUBLE) / 1000 AS threshold FROM range(50, 956, 5) g(k)),
c AS (
  SELECT va.run_id, g.threshold,
         count(*) FILTER (WHERE true_label = 1 AND score >= g.threshold) AS tp,
         count(*) FILTER (WHERE true_label = 0 AND score >= g.threshold) AS fp,
         count(*) FILTER (WHERE true_label = 1 AND score < g.threshold) AS fn,
         count(*) FILTER (WHERE true_label = 0 AND score < g.threshold) AS tn
  FROM va, grid g GROUP BY va.run_id, g.threshold
)
SELECT run_id, threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM c WHERE tp + fp > 0
