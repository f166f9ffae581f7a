-- ROC points per run at every distinct view-averaged score, plus the origin at +infinity.
WITH va AS (VIEW_AVERAGE),
tot AS (SELECT run_id, count(*) FILTER (WHERE true_label = 1) AS p, count(*) FILTER (WHERE true_label = 0) AS n FROM va GROUP BY run_id),
s AS (SELECT DISTINCT run_id, score AS threshold FROM va),
pts AS (
  SELECT s.run_id, s.threshold,
         count(*) FILTER (WHERE va.true_label = 0 AND va.score >= s.threshold) AS fn_,
         count(*) FILTER (WHERE va.true_label = 1 AND va.score >= s.threshold) AS tp_
  FROM s JOIN va USING (run_id) GROUP BY s.run_id, s.threshold
)
SELECT pts.run_id, pts.threshold, CASE WHEN n = 0 THEN NULL ELSE fn_ / n END AS fpr, CASE WHEN p = 0 THEN NULL ELSE tp_ / p END AS tpr
FROM pts JOIN tot USING (run_id)
UNION ALL
SELECT run_id, 'inf'::DOUBLE, CASE WHEN n = 0 THEN NULL ELSE 0.0 END, CASE WHEN p = 0 THEN NULL ELSE 0.0 END FROM tot
