-- Precision and recall per distinct score, prevalence and step-wise average precision per run.
WITH va AS (VIEW_AVERAGE),
tot AS (SELECT run_id, count(*) FILTER (WHERE true_label = 1) AS p, count(*) AS n FROM va GROUP BY run_id),
s AS (SELECT run_id, score AS threshold, count(*) FILTER (WHERE true_label = 1) AS pos FROM va GROUP BY run_id, score),
pts AS (
  SELECT s.run_id, s.threshold, s.pos,
         count(*) FILTER (WHERE va.true_label = 1 AND va.score >= s.threshold) AS tp_,
         count(*) FILTER (WHERE va.score >= s.threshold) AS k
  FROM s JOIN va USING (run_id) GROUP BY s.run_id, s.threshold, s.pos
),
ap AS (
  SELECT pts.run_id, CASE WHEN any_value(p) = 0 THEN NULL ELSE sum(pos * tp_ / k) / any_value(p) END AS average_precision
  FROM pts JOIN tot USING (run_id) GROUP BY pts.run_id
)
SELECT pts.run_id, pts.threshold, tp_ / k AS precision, CASE WHEN p = 0 THEN NULL ELSE tp_ / p END AS recall,
       p / n AS prevalence, ap.average_precision
FROM pts JOIN tot USING (run_id) JOIN ap USING (run_id)
