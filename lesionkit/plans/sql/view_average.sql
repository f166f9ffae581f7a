-- Mean score over each photo's distinct views per run; non-finite scores count as 0.5.
WITH d AS (SELECT DISTINCT ON (run_id, photo_id, "view") * FROM view_scores),
c AS (
  SELECT run_id, photo_id, "view", true_label,
         CASE WHEN CAST(score AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN 0.5 ELSE score END AS score
  FROM d
)
SELECT run_id, photo_id, arg_min(true_label, "view") AS true_label, count(*) AS views, avg(score) AS score
FROM c GROUP BY run_id, photo_id
