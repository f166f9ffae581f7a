-- Mean focal loss of clean-view scores: alpha (0.38, 0.62), gamma 1.5, smoothing 0.03.
WITH c AS (
  SELECT DISTINCT run_id, photo_id, true_label,
         CASE WHEN CAST(score AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN 0.5 ELSE score END AS score
  FROM view_scores WHERE "view" = 0
),
p AS (
  SELECT run_id, true_label AS y, least(greatest(score, 1e-7), 1 - 1e-7) AS p1 FROM c
),
q AS (
  SELECT run_id,
         CASE WHEN y = 1 THEN p1 ELSE 1 - p1 END AS py,
         CASE WHEN y = 1 THEN 1 - p1 ELSE p1 END AS po,
         CASE WHEN y = 1 THEN 0.62 ELSE 0.38 END AS a
  FROM p
)
SELECT run_id, count(*) AS rows, avg(a * pow(1 - py, 1.5) * -((1 - 0.03) * ln(py) + 0.03 * ln(po))) AS loss
FROM q GROUP BY run_id
