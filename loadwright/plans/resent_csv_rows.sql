-- CSV row ids delivered in more than one file
SELECT id, count(DISTINCT batch_id) AS batches, count(*) AS rows,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT (name, date, amount, category, note)) > 1 AS content_changed
FROM csv_batch_rows
WHERE id IS NOT NULL
GROUP BY id
HAVING count(DISTINCT batch_id) >= 2
