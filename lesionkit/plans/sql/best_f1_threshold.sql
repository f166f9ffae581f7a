-- Per run, the 0.05..0.95 grid point with the highest F1; ties to the lowest threshold.
WITH va AS (VIEW_AVERAGE),
grid AS (SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(5, 96) g(k)),
c AS (
  SELECT va.run_id, g.threshold,
         count(*) FILTER (WHERE true_label = 1 AND score >= g.threshold) AS tp,
         count(*) FILTER (WHERE true_label = 0 AND score >= g.threshold) AS fp,
         count(*) FILTER (WHERE true_label = 1 AND score < g.threshold) AS fn
  FROM va, grid g GROUP BY va.run_id, g.threshold
),
f AS (
  SELECT *, CASE WHEN 2 * tp + fn + fp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fn + fp) END AS f,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT run_id, threshold, f, precision, recall, tp, fp, fn
FROM f QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f DESC, threshold) = 1
