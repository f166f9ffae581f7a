-- One history row per run and epoch from batch logs, each batch_id once.
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM train_batches),
k AS (
  SELECT *, NOT (CAST(loss AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf')) AND batch_size IS NOT NULL AS kept FROM b
),
a AS (
  SELECT run_id, epoch, count(*) FILTER (WHERE kept) AS batches, count(*) FILTER (WHERE NOT kept) AS skipped,
         coalesce(sum(batch_size) FILTER (WHERE kept), 0) AS examples,
         sum(loss * batch_size) FILTER (WHERE kept) AS ls, sum(correct) FILTER (WHERE kept) AS c,
         sum(positives) FILTER (WHERE kept) AS p
  FROM k GROUP BY run_id, epoch
)
SELECT run_id, epoch, batches, skipped, examples,
       CASE WHEN examples = 0 THEN NULL ELSE ls / examples END AS mean_loss,
       CASE WHEN examples = 0 THEN NULL ELSE c / examples END AS accuracy,
       CASE WHEN examples = 0 THEN NULL ELSE p / examples END AS positive_share
FROM a
