-- CTEs over va(run_id, true_label, score): the recall-at-precision threshold per run as chosen(run_id, threshold, floor_used).
rp_grid AS (SELECT CAST(k AS DOUBLE) / 1000 AS threshold FROM range(50, 956, 5) g(k)),
rp_counts AS (
  SELECT va.run_id, g.threshold,
         count(*) FILTER (WHERE true_label = 1 AND score >= g.threshold) AS tp,
         count(*) FILTER (WHERE true_label = 0 AND score >= g.threshold) AS fp
  FROM va, rp_grid g GROUP BY va.run_id, g.threshold
),
rp_tiers AS (
  SELECT c.*, f.floor_used, f.tier FROM rp_counts c, (VALUES (0.40, 0), (0.39, 1), (0.38, 2)) f(floor_used, tier)
  WHERE tp > 0 AND 100 * tp >= CAST(round(f.floor_used * 100) AS INTEGER) * (tp + fp)
),
rp_best AS (
  SELECT run_id, threshold, floor_used FROM rp_tiers
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY tier, tp DESC, threshold) = 1
),
chosen AS (
  SELECT r.run_id, coalesce(b.threshold, 0.5) AS threshold, b.floor_used
  FROM (SELECT DISTINCT run_id FROM va) r LEFT JOIN rp_best b USING (run_id)
)
