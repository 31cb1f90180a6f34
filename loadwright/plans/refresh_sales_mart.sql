-- rows that two deliveries add to each table of the sales mart, and its rows after each
WITH runs AS (
    SELECT 1 AS run UNION ALL SELECT 2
), feed AS (
    SELECT *, CASE WHEN received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 ELSE 2 END AS delivery
    FROM dispense_feed WHERE source IS NOT NULL
), status AS (
    SELECT *, CASE WHEN updated_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 ELSE 2 END AS delivery
    FROM dispense_status
), staged AS (
    SELECT run, 'dispense_stg_' || lower(trim(source)) AS table_name,
           count(*) FILTER (delivery = run) AS added_rows, count(*) AS total_rows
    FROM feed JOIN runs ON delivery <= run GROUP BY 1, 2
    UNION ALL
    SELECT run, 'status_stg', count(*) FILTER (delivery = run), count(*)
    FROM status JOIN runs ON delivery <= run GROUP BY 1
), matches AS (
    SELECT run, dispense_id, count(*) AS n
    FROM status JOIN runs ON delivery <= run WHERE dispense_id IS NOT NULL GROUP BY 1, 2
), fact AS (
    SELECT r.run, coalesce(sum(coalesce(m.n, 1)) FILTER (f.delivery IS NOT NULL), 0) AS total_rows
    FROM runs r LEFT JOIN feed f ON f.delivery <= r.run
    LEFT JOIN matches m ON m.run = r.run AND m.dispense_id = f.id
    GROUP BY 1
)
SELECT run, table_name, 'append' AS mode, added_rows, total_rows FROM staged WHERE added_rows > 0
UNION ALL
SELECT run, 'sales_fact', 'replace', total_rows, total_rows FROM fact
