-- hours from dispensing to the first completed load of each row's file
WITH first_loads AS (
  SELECT batch_id, min(committed_at) AS loaded_at FROM staging_loads WHERE committed_at IS NOT NULL GROUP BY batch_id
), lags AS (
  SELECT lower(trim(source)) AS vendor, loaded_at,
         (epoch_us(loaded_at) - epoch_us(dispensed_at)) / 3600000000.0 AS hours
  FROM dispense_feed LEFT JOIN first_loads USING (batch_id)
)
SELECT vendor, count(*) AS rows, count(loaded_at) AS staged_rows, avg(hours) AS mean_hours,
       median(hours) AS median_hours, max(hours) AS max_hours
FROM lags GROUP BY vendor
