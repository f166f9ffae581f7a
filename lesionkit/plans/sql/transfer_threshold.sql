-- Validation-chosen thresholds (even photo ids) applied to test photos (odd ids): frozen, fallback and retune.
WITH base AS (SELECT * FROM (VIEW_AVERAGE)),
va AS (
  SELECT run_id || '|' || CASE WHEN photo_id % 2 = 0 THEN 'val' ELSE 'test' END AS run_id, true_label, score FROM base
),
RECALL_PICK,
picks AS (SELECT split_part(run_id, '|', 1) AS run, split_part(run_id, '|', 2) AS part, threshold FROM chosen),
tv AS (SELECT run, threshold AS tv FROM picks WHERE part = 'val'),
tt AS (SELECT run, threshold AS tt FROM picks WHERE part = 'test'),
test AS (SELECT run_id AS run, true_label, score FROM base WHERE photo_id % 2 = 1),
keeps AS (
  SELECT tv.run, tv.tv,
         count(*) FILTER (WHERE true_label = 1 AND score >= tv.tv) AS tp,
         count(*) FILTER (WHERE true_label = 0 AND score >= tv.tv) AS fp
  FROM tv JOIN test USING (run) GROUP BY ALL
),
modes AS (
  SELECT run, 'frozen' AS mode, tv AS threshold, 'val' AS source FROM keeps
  UNION ALL SELECT run, 'retune', tt, 'test' FROM tt
  UNION ALL
  SELECT k.run, 'fallback', CASE WHEN 100 * k.tp >= 40 * (k.tp + k.fp) THEN k.tv ELSE tt.tt END,
         CASE WHEN 100 * k.tp >= 40 * (k.tp + k.fp) THEN 'val' ELSE 'test' END
  FROM keeps k JOIN tt USING (run)
),
cm AS (
  SELECT m.run, m.mode, m.threshold, m.source,
         count(*) FILTER (WHERE t.true_label = 1 AND t.score >= m.threshold) AS tp,
         count(*) FILTER (WHERE t.true_label = 0 AND t.score >= m.threshold) AS fp,
         count(*) FILTER (WHERE t.true_label = 1 AND t.score < m.threshold) AS fn,
         count(*) FILTER (WHERE t.true_label = 0 AND t.score < m.threshold) AS tn
  FROM modes m JOIN test t USING (run) GROUP BY ALL
)
SELECT run AS run_id, mode, threshold, source, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM cm
