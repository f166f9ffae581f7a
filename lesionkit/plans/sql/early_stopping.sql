-- Best epoch by strict improvement and the epoch patience ran out, per run.
WITH h AS (
  SELECT DISTINCT h.run_id, h.epoch, c.stop_metric AS metric, c.patience,
         CASE c.stop_metric WHEN 'val_f1' THEN h.val_f1 ELSE h.val_auc END AS v,
         CASE c.stop_metric WHEN 'val_f1' THEN -1.0 ELSE 0.0 END AS start
  FROM run_history h JOIN run_configs c USING (run_id)
),
s AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS pos,
         greatest(start, coalesce(max(v) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), start)) AS prev
  FROM h
),
i AS (SELECT *, v > prev AS improves FROM s),
l AS (
  SELECT *, coalesce(max(CASE WHEN improves THEN pos END) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_pos
  FROM i
),
stops AS (
  SELECT run_id, metric, patience, min(CASE WHEN pos - last_pos >= patience THEN epoch END) AS stop_epoch, max(epoch) AS last_epoch
  FROM l GROUP BY run_id, metric, patience
),
best AS (
  SELECT l.run_id, max(l.epoch) AS best_epoch, arg_max(l.v, l.epoch) AS best_value
  FROM l JOIN stops USING (run_id)
  WHERE l.improves AND (stops.stop_epoch IS NULL OR l.epoch <= stops.stop_epoch) GROUP BY l.run_id
)
SELECT s.run_id, s.metric, CAST(s.patience AS INTEGER) AS patience, CAST(b.best_epoch AS INTEGER) AS best_epoch, b.best_value,
       CAST(s.stop_epoch AS INTEGER) AS stop_epoch, CAST(s.last_epoch AS INTEGER) AS last_epoch
FROM stops s LEFT JOIN best b USING (run_id)
