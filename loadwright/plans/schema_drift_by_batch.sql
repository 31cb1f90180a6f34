-- first file carrying each CSV column and how many files carry it
WITH b AS (
    SELECT batch_id, min(received_at) AS t,
           count(id) > 0 AS has_id, count(name) > 0 AS has_name, count(date) > 0 AS has_date,
           count(amount) > 0 AS has_amount, count(category) > 0 AS has_category, count(note) > 0 AS has_note
    FROM csv_batch_rows GROUP BY batch_id
), s AS (
    SELECT 'id' AS column_name, batch_id, t, has_id AS carried FROM b
    UNION ALL SELECT 'name', batch_id, t, has_name FROM b
    UNION ALL SELECT 'date', batch_id, t, has_date FROM b
    UNION ALL SELECT 'amount', batch_id, t, has_amount FROM b
    UNION ALL SELECT 'category', batch_id, t, has_category FROM b
    UNION ALL SELECT 'note', batch_id, t, has_note FROM b
), r AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY NOT carried, t, batch_id) AS rn FROM s
)
SELECT column_name,
       CASE WHEN carried THEN batch_id END AS first_batch_id,
       CASE WHEN carried THEN t END AS first_received_at,
       (SELECT count(*) FROM s s2 WHERE s2.column_name = r.column_name AND s2.carried) AS batches_with_values,
       (SELECT count(*) FROM s s2 WHERE s2.column_name = r.column_name) AS batches
FROM r WHERE rn = 1
