-- Reliability per run and score bin (10 bins) with the run's expected calibration error.
WITH va AS (VIEW_AVERAGE),
b AS (
  SELECT run_id, least(CAST(floor(score * 10) AS INTEGER), 9) AS bin, count(*) AS photos, avg(score) AS mean_score,
         avg(CAST(true_label AS DOUBLE)) AS positive_rate
  FROM va GROUP BY run_id, least(CAST(floor(score * 10) AS INTEGER), 9)
)
SELECT run_id, bin, photos, mean_score, positive_rate, abs(mean_score - positive_rate) AS gap,
       sum(photos * abs(mean_score - positive_rate)) OVER (PARTITION BY run_id) / sum(photos) OVER (PARTITION BY run_id) AS ece
FROM b
