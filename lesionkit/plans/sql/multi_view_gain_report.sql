-- Per multi-view run: AUC and tuned recall of view averaging against the clean view.
WITH nv AS (SELECT run_id, count(DISTINCT "view") AS views FROM view_scores GROUP BY run_id HAVING count(DISTINCT "view") > 1),
multi AS (SELECT run_id, photo_id, true_label, score FROM (VIEW_AVERAGE) WHERE run_id IN (SELECT run_id FROM nv)),
single AS (
  SELECT DISTINCT run_id, photo_id, true_label,
         CASE WHEN CAST(score AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN 0.5 ELSE score END AS score
  FROM view_scores WHERE "view" = 0 AND run_id IN (SELECT run_id FROM nv)
),
va AS (
  SELECT run_id || '|single' AS run_id, true_label, score FROM single
  UNION ALL SELECT run_id || '|multi', true_label, score FROM multi
),
PAIR_AUC,
RECALL_PICK,
pc AS (
  SELECT ch.run_id, ch.threshold,
         count(*) FILTER (WHERE va.true_label = 1 AND va.score >= ch.threshold) AS tp,
         count(*) FILTER (WHERE va.true_label = 1) AS p
  FROM chosen ch JOIN va USING (run_id) GROUP BY ALL
),
w AS (
  SELECT split_part(a.run_id, '|', 1) AS run, split_part(a.run_id, '|', 2) AS scoring, a.auc, pc.threshold,
         CASE WHEN p = 0 THEN 0.0 ELSE tp / p END AS recall, tp
  FROM auc_t a JOIN pc USING (run_id)
)
SELECT s.run AS run_id, nv.views, s.auc AS auc_single, m.auc AS auc_multi, m.auc - s.auc AS auc_gain,
       s.threshold AS threshold_single, m.threshold AS threshold_multi, s.recall AS recall_single,
       m.recall AS recall_multi, m.tp - s.tp AS tp_gain
FROM w s JOIN w m ON s.run = m.run AND s.scoring = 'single' AND m.scoring = 'multi' JOIN nv ON nv.run_id = s.run
