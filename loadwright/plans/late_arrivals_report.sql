-- rows, late rows and worst delay per vendor and arrival day
SELECT lower(trim(source)) AS vendor,
       CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_day,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(dispensed_at) > 48 * 3600000000) AS late_rows,
       max(epoch_us(received_at) - epoch_us(dispensed_at)) / 3600000000.0 AS max_delay_hours
FROM dispense_feed
GROUP BY 1, 2
