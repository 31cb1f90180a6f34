-- daily dispenses per vendor over the latest versions
WITH latest AS (
SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, lower(trim(source)) AS vendor,
           row_number() OVER (PARTITION BY id, lower(trim(source))
                              ORDER BY received_at DESC, batch_id DESC, file_name DESC,
                                       source DESC NULLS LAST, store_code DESC NULLS LAST,
                                       dispense_type DESC NULLS LAST, product_code DESC NULLS LAST,
                                       quantity DESC NULLS LAST, amount DESC NULLS LAST,
                                       dispensed_at DESC NULLS LAST, note DESC NULLS LAST) AS rn
    FROM dispense_feed f
    WHERE id IS NOT NULL
) WHERE rn = 1
)
SELECT CAST(dispensed_at AT TIME ZONE 'UTC' AS DATE) AS dispense_day,
       vendor,
       count(*) AS dispenses,
       CAST(sum(amount) AS DECIMAL(23, 2)) AS total_amount,
       sum(quantity) AS total_quantity,
       count(*) FILTER (WHERE lower(trim(dispense_type)) = 'return_to_stock') AS returns
FROM latest
GROUP BY 1, 2
