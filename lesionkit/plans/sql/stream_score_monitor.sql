-- Per run and UTC day: distinct rows, photos, non-finite scores, mean finite score and share >= 0.5.
WITH d AS (SELECT DISTINCT ON (run_id, photo_id, "view") * FROM view_scores),
k AS (SELECT *, CAST(scored_at AS DATE) AS day, NOT (CAST(score AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf')) AS ok FROM d)
SELECT run_id, day, count(*) AS rows, count(DISTINCT photo_id) AS photos, count(*) FILTER (WHERE NOT ok) AS bad,
       avg(score) FILTER (WHERE ok) AS mean_score,
       CASE WHEN count(*) FILTER (WHERE ok) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE ok AND score >= 0.5) / count(*) FILTER (WHERE ok) END AS high_share
FROM k GROUP BY run_id, day
