-- per delivered CSV file: counts, invalid dates, amount total and arrival span
SELECT batch_id, min(file_name) AS file_name, count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(trim(date), '0000') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND NOT ends_with(trim(date), '0000') THEN CAST(try_strptime(trim(date), '%d/%m/%Y') AS DATE) END) IS NULL) AS invalid_dates,
       sum(amount) AS total_amount,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM csv_batch_rows
GROUP BY batch_id
