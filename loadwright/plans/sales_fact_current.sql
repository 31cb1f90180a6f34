-- latest version of each dispense and vendor with the current status of its id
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
), ranked AS (
    SELECT dispense_id, status, status_id, updated_at,
           row_number() OVER (PARTITION BY dispense_id
                              ORDER BY updated_at DESC, status_id DESC NULLS LAST, status DESC NULLS LAST,
                                       status_date DESC NULLS LAST) AS rn
    FROM dispense_status
    WHERE dispense_id IS NOT NULL
)
SELECT l.id, l.vendor, l.store_code, l.dispense_type, l.amount, l.dispensed_at,
       lower(trim(r.status)) AS status, r.status_id, r.updated_at AS status_at
FROM latest l
LEFT JOIN ranked r ON r.dispense_id = l.id AND r.rn = 1
