-- AUC, precision, recall and F1 at 0.5 per run for single (view 0) and multi (view mean) scoring, with deltas.
WITH multi AS (SELECT run_id, photo_id, true_label, score FROM (VIEW_AVERAGE)),
single AS (
  SELECT DISTINCT run_id, photo_id, true_label,
         CASE WHEN CAST(score AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN 0.5 ELSE score END AS score
  FROM view_scores WHERE "view" = 0
),
va AS (
  SELECT run_id || '|single' AS run_id, true_label, score FROM single
  UNION ALL SELECT run_id || '|multi', true_label, score FROM multi
),
PAIR_AUC,
pr AS (
  SELECT run_id, count(*) FILTER (WHERE true_label = 1 AND score >= 0.5) AS tp,
         count(*) FILTER (WHERE true_label = 0 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE true_label = 1 AND score < 0.5) AS fn
  FROM va GROUP BY run_id
),
wide AS (
  SELECT split_part(a.run_id, '|', 1) AS run, split_part(a.run_id, '|', 2) AS scoring, a.auc,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM auc_t a JOIN pr USING (run_id)
),
long AS (
  SELECT run, scoring, 'auc' AS metric, auc AS value FROM wide
  UNION ALL SELECT run, scoring, 'precision', precision FROM wide
  UNION ALL SELECT run, scoring, 'recall', recall FROM wide
  UNION ALL SELECT run, scoring, 'f1', f1 FROM wide
)
SELECT l.run AS run_id, l.scoring, l.metric, l.value, l.value - b.value AS delta_baseline,
       max(CASE WHEN l.scoring = 'multi' THEN l.value END) OVER (PARTITION BY l.run, l.metric)
       - max(CASE WHEN l.scoring = 'single' THEN l.value END) OVER (PARTITION BY l.run, l.metric) AS delta_multi
FROM long l LEFT JOIN long b ON b.run = 'r01' AND b.scoring = l.scoring AND b.metric = l.metric
