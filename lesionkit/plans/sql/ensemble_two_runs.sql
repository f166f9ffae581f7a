-- Equal-weight ensemble of runs r04 and r12 on the photos both scored.
WITH va AS (VIEW_AVERAGE),
a AS (SELECT photo_id, true_label, score FROM va WHERE run_id = 'r04'),
b AS (SELECT photo_id, score FROM va WHERE run_id = 'r12')
SELECT a.photo_id, a.true_label AS label, a.score AS score_a, b.score AS score_b,
       0.5 * a.score + 0.5 * b.score AS score, CAST(0.5 * a.score + 0.5 * b.score >= 0.5 AS INTEGER) AS pred
FROM a JOIN b USING (photo_id)
