-- rows, null rows and distinct values of every dispense feed column
SELECT 'id' AS column_name, count(*) AS total_rows, count(*) - count(id) AS null_rows, count(DISTINCT id) AS distinct_values FROM dispense_feed
UNION ALL
SELECT 'source' AS column_name, count(*) AS total_rows, count(*) - count(source) AS null_rows, count(DISTINCT source) AS distinct_values FROM dispense_feed
UNION ALL
SELECT 'store_code' AS column_name, count(*) AS total_rows, count(*) - count(store_code) AS null_rows, count(DISTINCT store_code) AS distinct_values FROM dispense_feed
UNION ALL
SELECT 'dispense_type' AS column_name, count(*) AS total_rows, count(*) - count(dispense_type) AS null_rows, count(DISTINCT dispense_type) AS distinct_values FROM dispense_feed
UNION ALL
SELECT 'product_code' AS column_name, count(*) AS total_rows, count(*) - count(product_code) AS null_rows, count(DISTINCT product_code) AS distinct_values FROM dispense_feed
UNION ALL
SELECT 'quantity' AS column_name, count(*) AS total_rows, count(*) - count(quantity) AS null_rows, count(DISTINCT quantity) AS distinct_values FROM dispense_feed
UNION ALL
SELECT 'amount' AS column_name, count(*) AS total_rows, count(*) - count(amount) AS null_rows, count(DISTINCT amount) AS distinct_values FROM dispense_feed
UNION ALL
SELECT 'dispensed_at' AS column_name, count(*) AS total_rows, count(*) - count(dispensed_at) AS null_rows, count(DISTINCT dispensed_at) AS distinct_values FROM dispense_feed
UNION ALL
SELECT 'received_at' AS column_name, count(*) AS total_rows, count(*) - count(received_at) AS null_rows, count(DISTINCT received_at) AS distinct_values FROM dispense_feed
UNION ALL
SELECT 'batch_id' AS column_name, count(*) AS total_rows, count(*) - count(batch_id) AS null_rows, count(DISTINCT batch_id) AS distinct_values FROM dispense_feed
UNION ALL
SELECT 'file_name' AS column_name, count(*) AS total_rows, count(*) - count(file_name) AS null_rows, count(DISTINCT file_name) AS distinct_values FROM dispense_feed
UNION ALL
SELECT 'note' AS column_name, count(*) AS total_rows, count(*) - count(note) AS null_rows, count(DISTINCT note) AS distinct_values FROM dispense_feed
