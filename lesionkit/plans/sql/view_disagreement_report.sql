-- Per run and multi-view photo: score range, population deviation and whether views straddle 0.5.
WITH d AS (SELECT DISTINCT ON (run_id, photo_id, "view") * FROM view_scores),
c AS (SELECT run_id, photo_id, CASE WHEN CAST(score AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN 0.5 ELSE score END AS score FROM d)
SELECT run_id, photo_id, count(*) AS views, min(score) AS min_score, max(score) AS max_score, stddev_pop(score) AS spread,
       min(score) < 0.5 AND max(score) >= 0.5 AS flips
FROM c GROUP BY run_id, photo_id HAVING count(*) > 1
