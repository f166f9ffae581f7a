-- Per-class and summary rows per run at view-averaged score >= 0.5.
WITH va AS (VIEW_AVERAGE),
cm AS (
  SELECT run_id,
         count(*) FILTER (WHERE true_label = 0 AND score < 0.5) AS tn,
         count(*) FILTER (WHERE true_label = 0 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE true_label = 1 AND score < 0.5) AS fn,
         count(*) FILTER (WHERE true_label = 1 AND score >= 0.5) AS tp
  FROM va GROUP BY run_id
),
r AS (
  SELECT run_id, tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         (tp + tn) / (tn + fp + fn + tp) AS acc
  FROM cm
),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM r
)
SELECT run_id, '0' AS "row", p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT run_id, 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT run_id, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT run_id, 'weighted', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f
