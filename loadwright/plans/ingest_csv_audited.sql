-- one audit row per delivered CSV file loaded in arrival order
WITH b AS (
    SELECT batch_id, max(received_at) AS load_at, count(*) AS source_count
    FROM csv_batch_rows GROUP BY batch_id
)
SELECT 'manual_dag' AS dag_name, 'ledger' AS vendor, 'csv_ingest' AS model_name, source_count,
       'raw_finance_ledger.csv_ingest' AS target_table_name, load_at AS audit_datetime,
       CAST(coalesce(sum(source_count) OVER (PARTITION BY CAST(load_at AT TIME ZONE 'UTC' AS DATE)
                                             ORDER BY load_at, batch_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS target_count
FROM b
