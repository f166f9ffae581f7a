-- Distinct score rows with NaN and infinite scores replaced by 0.5 and flagged.
SELECT run_id, photo_id, "view", true_label,
       CASE WHEN CAST(score AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN 0.5 ELSE score END AS score,
       (CAST(score AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf')) AS replaced
FROM (SELECT DISTINCT ON (run_id, photo_id, "view") * FROM view_scores)
