-- Melanomas that more than half of the runs called benign.
WITH called AS (RUN_PREDICTIONS),
missed AS (
    SELECT photo_id, count(*) AS runs, count(*) FILTER (pred = 0) AS missed, avg(score) AS mean_score
    FROM called WHERE true_label = 1 GROUP BY photo_id
)
SELECT photo_id, record_id, impression_1, image_path, runs, missed, mean_score
FROM missed LEFT JOIN (LATEST_MANIFEST) AS sheet USING (photo_id) LEFT JOIN (RESOLVED_PATHS) AS located USING (photo_id)
WHERE 2 * missed > runs
