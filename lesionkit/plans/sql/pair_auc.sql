-- CTEs over va(run_id, true_label, score): exact pairwise AUC per run as auc_t(run_id, positives, negatives, auc).
pa_pairs AS (
  SELECT p.run_id,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM va p JOIN va n ON p.run_id = n.run_id AND p.true_label = 1 AND n.true_label = 0
  GROUP BY p.run_id
),
pa_counts AS (
  SELECT run_id, count(*) FILTER (WHERE true_label = 1) AS positives, count(*) FILTER (WHERE true_label = 0) AS negatives
  FROM va GROUP BY run_id
),
auc_t AS (
  SELECT c.run_id, c.positives, c.negatives,
         CASE WHEN c.positives * c.negatives = 0 THEN NULL ELSE coalesce(p.wins, 0) / (c.positives * c.negatives) END AS auc
  FROM pa_counts c LEFT JOIN pa_pairs p USING (run_id)
)
