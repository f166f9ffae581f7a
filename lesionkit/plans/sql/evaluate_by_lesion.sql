-- Report row per run with the photos of a lesion record judged together by their mean score.
WITH photos AS (
  SELECT a.run_id, a.photo_id, a.true_label, a.score,
         CASE WHEN m.record_id IS NULL THEN 'photo ' || a.photo_id ELSE 'record ' || m.record_id END AS lesion
  FROM (VIEW_AVERAGE) a LEFT JOIN (LATEST_MANIFEST) m USING (photo_id)
),
va AS (
  SELECT run_id, lesion, max(true_label) AS true_label, round(avg(score), 9) AS score, count(*) AS photos
  FROM photos GROUP BY run_id, lesion
),
RECALL_PICK,
PAIR_AUC,
cm AS (
  SELECT ch.run_id, ch.threshold, CAST(sum(va.photos) AS BIGINT) AS photos,
         count(*) FILTER (WHERE va.true_label = 0 AND va.score < ch.threshold) AS tn,
         count(*) FILTER (WHERE va.true_label = 0 AND va.score >= ch.threshold) AS fp,
         count(*) FILTER (WHERE va.true_label = 1 AND va.score < ch.threshold) AS fn,
         count(*) FILTER (WHERE va.true_label = 1 AND va.score >= ch.threshold) AS tp
  FROM chosen ch JOIN va USING (run_id) GROUP BY ALL
)
SELECT cm.run_id, cm.photos, a.positives + a.negatives AS lesions, a.positives, a.auc, cm.threshold, tn, fp, fn, tp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM cm JOIN auc_t a USING (run_id)
