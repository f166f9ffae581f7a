-- Per-class densities on 40 equal bins of view-averaged scores.
WITH va AS (VIEW_AVERAGE),
binned AS (SELECT run_id, true_label AS label, least(CAST(floor(score * 40) AS INTEGER), 39) AS bin FROM va),
totals AS (
  SELECT run_id, count(*) FILTER (WHERE true_label = 0) AS n0, count(*) FILTER (WHERE true_label = 1) AS n1
  FROM va GROUP BY run_id
),
spine AS (
  SELECT t.run_id, l.label, b.bin, t.n0, t.n1
  FROM totals t, (VALUES (0), (1)) l(label), range(40) b(bin)
),
counts AS (SELECT run_id, label, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT s.run_id, s.label, CAST(s.bin AS INTEGER) AS bin, s.bin / 40.0 AS lower, (s.bin + 1) / 40.0 AS upper,
       coalesce(c.n, 0) AS count,
       CASE WHEN (CASE WHEN s.label = 1 THEN s.n1 ELSE s.n0 END) = 0 THEN NULL
            ELSE coalesce(c.n, 0) / ((CASE WHEN s.label = 1 THEN s.n1 ELSE s.n0 END) * (1.0 / 40)) END AS density
FROM spine s LEFT JOIN counts c USING (run_id, label, bin)
