-- delivered files against their staging loads
WITH found AS (
  SELECT batch_id, 1 AS delivered, 0 AS completed, 0 AS failed, 0 AS staged FROM dispense_feed
  UNION ALL
  SELECT batch_id, 0, (committed_at IS NOT NULL)::INT, (committed_at IS NULL)::INT,
         CASE WHEN committed_at IS NOT NULL THEN coalesce(added_rows, 0) ELSE 0 END
  FROM staging_loads
), files AS (
  SELECT batch_id, sum(delivered)::BIGINT AS delivered_rows, sum(completed)::BIGINT AS completed_loads,
         sum(failed)::BIGINT AS failed_loads, sum(staged)::BIGINT AS staged_rows
  FROM found GROUP BY batch_id
)
SELECT *, CASE WHEN delivered_rows = 0 THEN 'not_delivered'
               WHEN completed_loads = 0 THEN 'not_loaded'
               WHEN completed_loads > 1 THEN 'loaded_again'
               WHEN staged_rows < delivered_rows THEN 'incomplete'
               WHEN staged_rows > delivered_rows THEN 'surplus'
               ELSE 'ok' END AS outcome
FROM files
