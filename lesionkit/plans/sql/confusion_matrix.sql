-- Confusion counts per run at view-averaged score >= 0.5.
WITH va AS (VIEW_AVERAGE)
SELECT run_id,
       count(*) FILTER (WHERE true_label = 0 AND score < 0.5) AS tn,
       count(*) FILTER (WHERE true_label = 0 AND score >= 0.5) AS fp,
       count(*) FILTER (WHERE true_label = 1 AND score < 0.5) AS fn,
       count(*) FILTER (WHERE true_label = 1 AND score >= 0.5) AS tp
FROM va GROUP BY run_id
