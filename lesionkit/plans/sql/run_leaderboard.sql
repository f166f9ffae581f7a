-- Runs ranked by view-averaged AUC with settings and tuned operating point.
WITH va AS (VIEW_AVERAGE),
RECALL_PICK,
PAIR_AUC,
pc AS (
  SELECT ch.run_id, ch.threshold,
         count(*) FILTER (WHERE va.true_label = 1 AND va.score >= ch.threshold) AS tp,
         count(*) FILTER (WHERE va.true_label = 0 AND va.score >= ch.threshold) AS fp,
         count(*) FILTER (WHERE va.true_label = 1) AS p
  FROM chosen ch JOIN va USING (run_id) GROUP BY ALL
)
SELECT a.run_id, CAST(row_number() OVER (ORDER BY a.auc DESC NULLS LAST, a.run_id) AS INTEGER) AS rank,
       c.backbone, c.fusion, c.policy, a.auc, pc.threshold,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN p = 0 THEN 0.0 ELSE tp / p END AS recall
FROM auc_t a JOIN pc USING (run_id) LEFT JOIN run_configs c USING (run_id)
