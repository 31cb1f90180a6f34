-- loads, rows added and deleted and operations per table and load day
WITH l AS (
    SELECT c.*, CAST(coalesce(m.added, 0) AS BIGINT) AS added_rows, CAST(coalesce(m.deleted, 0) AS BIGINT) AS deleted_rows
    FROM load_commits c
    LEFT JOIN (SELECT added_snapshot_id, sum(coalesce(added_rows_count, 0)) AS added,
                      sum(coalesce(deleted_rows_count, 0)) AS deleted
               FROM load_manifests GROUP BY 1) m ON m.added_snapshot_id = c.snapshot_id
)
SELECT table_name, CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS load_day, count(*) AS loads,
       sum(added_rows) AS added_rows, sum(deleted_rows) AS deleted_rows,
       list_sort(list(DISTINCT operation)) AS operations
FROM l GROUP BY 1, 2
