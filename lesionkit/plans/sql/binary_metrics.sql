-- Accuracy, precision, recall and F1 per run at view-averaged score >= 0.5.
WITH va AS (VIEW_AVERAGE),
cm AS (
  SELECT run_id,
         count(*) FILTER (WHERE true_label = 0 AND score < 0.5) AS tn,
         count(*) FILTER (WHERE true_label = 0 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE true_label = 1 AND score < 0.5) AS fn,
         count(*) FILTER (WHERE true_label = 1 AND score >= 0.5) AS tp
  FROM va GROUP BY run_id
)
SELECT run_id, 0.5 AS threshold,
       (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM cm
