-- loads whose rows changed by more than 10 percent from the previous load
WITH l AS (
    SELECT c.*, CAST(coalesce(m.added, 0) AS BIGINT) AS added_rows, CAST(coalesce(m.deleted, 0) AS BIGINT) AS deleted_rows
    FROM load_commits c
    LEFT JOIN (SELECT added_snapshot_id, sum(coalesce(added_rows_count, 0)) AS added,
                      sum(coalesce(deleted_rows_count, 0)) AS deleted
               FROM load_manifests GROUP BY 1) m ON m.added_snapshot_id = c.snapshot_id
), p AS (
    SELECT *, lag(added_rows) OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id) AS previous_rows FROM l
), c AS (
    SELECT *, CASE WHEN previous_rows <> 0 THEN CAST(CASE WHEN previous_rows = 0 THEN CASE WHEN added_rows = 0 THEN CAST(0 AS DECIMAL(20, 2)) END
                ELSE CAST(sign(added_rows - previous_rows) * sign(previous_rows) * ((abs(added_rows - previous_rows) * 20000 + abs(previous_rows)) // (2 * abs(previous_rows))) AS DECIMAL(38, 0)) / 100 END AS DECIMAL(20, 2)) END AS change_pct
    FROM p WHERE previous_rows IS NOT NULL
)
SELECT table_name, snapshot_id, committed_at, added_rows AS rows, previous_rows, change_pct
FROM c WHERE change_pct IS NULL OR abs(change_pct) > 10
