-- every load with its rows, rank from newest and previous load's rows
WITH l AS (
    SELECT c.*, CAST(coalesce(m.added, 0) AS BIGINT) AS added_rows, CAST(coalesce(m.deleted, 0) AS BIGINT) AS deleted_rows
    FROM load_commits c
    LEFT JOIN (SELECT added_snapshot_id, sum(coalesce(added_rows_count, 0)) AS added,
                      sum(coalesce(deleted_rows_count, 0)) AS deleted
               FROM load_manifests GROUP BY 1) m ON m.added_snapshot_id = c.snapshot_id
)
SELECT table_name, snapshot_id, committed_at, operation, added_rows,
       CAST(row_number() OVER w AS INTEGER) AS load_rank,
       lead(added_rows) OVER w AS previous_rows
FROM l
WINDOW w AS (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC)
