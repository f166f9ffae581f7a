-- Ensemble of r04 and r12 against the better member on AUC, precision, recall and F1 at 0.5.
WITH base AS (VIEW_AVERAGE),
a AS (SELECT photo_id, true_label, score FROM base WHERE run_id = 'r04'),
b AS (SELECT photo_id, score FROM base WHERE run_id = 'r12'),
e AS (SELECT a.photo_id, a.true_label, a.score AS sa, b.score AS sb, 0.5 * a.score + 0.5 * b.score AS se FROM a JOIN b USING (photo_id)),
va AS (
  SELECT 'ensemble' AS run_id, true_label, se AS score FROM e
  UNION ALL SELECT 'r04', true_label, sa FROM e
  UNION ALL SELECT 'r12', true_label, sb FROM e
),
PAIR_AUC,
pr AS (
  SELECT run_id, count(*) FILTER (WHERE true_label = 1 AND score >= 0.5) AS tp,
         count(*) FILTER (WHERE true_label = 0 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE true_label = 1 AND score < 0.5) AS fn
  FROM va GROUP BY run_id
),
m AS (
  SELECT run_id, auc, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM auc_t JOIN pr USING (run_id)
),
long AS (
  SELECT run_id, 'auc' AS metric, auc AS v FROM m UNION ALL SELECT run_id, 'precision', precision FROM m
  UNION ALL SELECT run_id, 'recall', recall FROM m UNION ALL SELECT run_id, 'f1', f1 FROM m
),
piv AS (
  SELECT metric, max(v) FILTER (WHERE run_id = 'ensemble') AS ens, max(v) FILTER (WHERE run_id = 'r04') AS va_,
         max(v) FILTER (WHERE run_id = 'r12') AS vb
  FROM long GROUP BY metric
)
SELECT metric, ens AS ensemble, CASE WHEN vb > va_ THEN vb ELSE va_ END AS best_member,
       CASE WHEN vb > va_ THEN 'r12' ELSE 'r04' END AS best_run, ens - CASE WHEN vb > va_ THEN vb ELSE va_ END AS delta
FROM piv
