-- tables whose newest load is more than 30 days behind the newest load of any table
WITH t AS (
    SELECT table_name, max(committed_at) AS last_committed_at, count(*) AS loads FROM load_commits GROUP BY 1
), b AS (
    SELECT *, (SELECT epoch_us(max(committed_at)) FROM load_commits) - epoch_us(last_committed_at) AS behind FROM t
)
SELECT table_name, last_committed_at, CAST(behind // 86400000000 AS INTEGER) AS days_behind, loads
FROM b WHERE behind > 30 * 86400000000
