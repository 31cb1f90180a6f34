-- change in rows added between the two newest loads of every table, graded
WITH l AS (
    SELECT c.*, CAST(coalesce(m.added, 0) AS BIGINT) AS added_rows, CAST(coalesce(m.deleted, 0) AS BIGINT) AS deleted_rows
    FROM load_commits c
    LEFT JOIN (SELECT added_snapshot_id, sum(coalesce(added_rows_count, 0)) AS added,
                      sum(coalesce(deleted_rows_count, 0)) AS deleted
               FROM load_manifests GROUP BY 1) m ON m.added_snapshot_id = c.snapshot_id
), r AS (
    SELECT table_name, added_rows,
           row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS rn
    FROM l
), t AS (
    SELECT table_name,
           max(CASE WHEN rn = 1 THEN added_rows END) AS latest_rows,
           coalesce(max(CASE WHEN rn = 2 THEN added_rows END), max(CASE WHEN rn = 1 THEN added_rows END)) AS previous_rows
    FROM r GROUP BY table_name
), c AS (
    SELECT *, CAST(CASE WHEN previous_rows = 0 THEN CASE WHEN latest_rows = 0 THEN CAST(0 AS DECIMAL(20, 2)) END
                ELSE CAST(sign(latest_rows - previous_rows) * sign(previous_rows) * ((abs(latest_rows - previous_rows) * 20000 + abs(previous_rows)) // (2 * abs(previous_rows))) AS DECIMAL(38, 0)) / 100 END AS DECIMAL(20, 2)) AS change_pct FROM t
), f AS (
    SELECT *, CASE WHEN round(change_pct, 0) >= 1 THEN CAST(round(change_pct, 0) AS BIGINT)
                   ELSE 2 - CAST(round(change_pct, 0) AS BIGINT) END AS failures
    FROM c
)
SELECT table_name, latest_rows, previous_rows, change_pct, failures,
       CASE WHEN failures IS NULL OR failures > 10 THEN 'error' WHEN failures > 5 THEN 'warn' ELSE 'pass' END AS status
FROM f
