-- Report row of run r12: AUC, tuned threshold, confusion counts and summary metrics.
WITH va AS (SELECT * FROM (VIEW_AVERAGE) WHERE run_id = 'r12'),
RECALL_PICK,
PAIR_AUC,
cm AS (
  SELECT ch.run_id, ch.threshold,
         count(*) FILTER (WHERE va.true_label = 0 AND va.score < ch.threshold) AS tn,
         count(*) FILTER (WHERE va.true_label = 0 AND va.score >= ch.threshold) AS fp,
         count(*) FILTER (WHERE va.true_label = 1 AND va.score < ch.threshold) AS fn,
         count(*) FILTER (WHERE va.true_label = 1 AND va.score >= ch.threshold) AS tp
  FROM chosen ch JOIN va USING (run_id) GROUP BY ALL
)
SELECT cm.run_id, a.positives + a.negatives AS photos, a.positives, a.auc, cm.threshold, tn, fp, fn, tp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       (tp + tn) / (tp + tn + fp + fn) AS accuracy
FROM cm JOIN auc_t a USING (run_id)
