-- Per run, the fine-grid point with the highest recall at precision >= 0.40, relaxed to 0.39 and 0.38, else 0.5.
WITH va AS (VIEW_AVERAGE),
grid AS (SELECT CAST(k AS DOUBLE) / 1000 AS threshold FROM range(50, 956, 5) g(k)),
c AS (
  SELECT va.run_id, g.threshold,
         count(*) FILTER (WHERE true_label = 1 AND score >= g.threshold) AS tp,
         count(*) FILTER (WHERE true_label = 0 AND score >= g.threshold) AS fp,
         count(*) FILTER (WHERE true_label = 1) AS p
  FROM va, grid g GROUP BY va.run_id, g.threshold
),
tiers AS (
  SELECT c.*, f.floor_used, f.tier FROM c, (VALUES (0.40, 0), (0.39, 1), (0.38, 2)) f(floor_used, tier)
  WHERE tp > 0 AND 100 * tp >= CAST(round(f.floor_used * 100) AS INTEGER) * (tp + fp)
),
best AS (
  SELECT run_id, threshold, floor_used FROM tiers
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY tier, tp DESC, threshold) = 1
),
runs AS (SELECT DISTINCT run_id FROM va),
chosen AS (
  SELECT r.run_id, coalesce(b.threshold, 0.5) AS threshold, b.floor_used FROM runs r LEFT JOIN best b USING (run_id)
),
counts AS (
  SELECT ch.run_id, ch.threshold, ch.floor_used,
         count(*) FILTER (WHERE va.true_label = 1 AND va.score >= ch.threshold) AS tp,
         count(*) FILTER (WHERE va.true_label = 0 AND va.score >= ch.threshold) AS fp,
         count(*) FILTER (WHERE va.true_label = 1) AS p
  FROM chosen ch JOIN va USING (run_id) GROUP BY ALL
)
SELECT run_id, threshold, floor_used,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN p = 0 THEN 0.0 ELSE tp / p END AS recall, tp, fp
FROM counts
