-- Per run and skin type: photos, positives, pairwise AUC, precision and recall at 0.5.
WITH m AS (LATEST_MANIFEST),
base AS (SELECT * FROM (VIEW_AVERAGE)),
g AS (
  SELECT b.run_id || '|' || CASE WHEN coalesce(upper(trim(m.fitzpatrick, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '') = '' THEN 'missing'
                                 ELSE upper(trim(m.fitzpatrick, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) END AS run_id,
         b.run_id AS run, CASE WHEN coalesce(upper(trim(m.fitzpatrick, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '') = '' THEN 'missing'
                               ELSE upper(trim(m.fitzpatrick, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) END AS fitzpatrick,
         b.true_label, b.score
  FROM base b LEFT JOIN m USING (photo_id)
),
va AS (SELECT run_id, true_label, score FROM g),
PAIR_AUC,
pr AS (
  SELECT run_id, any_value(run) AS run, any_value(fitzpatrick) AS fitzpatrick,
         count(*) FILTER (WHERE true_label = 1 AND score >= 0.5) AS tp,
         count(*) FILTER (WHERE true_label = 0 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE true_label = 1 AND score < 0.5) AS fn
  FROM g GROUP BY run_id
)
SELECT pr.run AS run_id, pr.fitzpatrick, a.positives + a.negatives AS photos, a.positives, a.auc,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM pr JOIN auc_t a USING (run_id)
