-- dispenses delivered again by a vendor with different content
WITH f AS (
    SELECT *, lower(trim(source)) AS vendor FROM dispense_feed WHERE id IS NOT NULL
), g AS (
    SELECT id, vendor,
           count(DISTINCT (store_code, dispense_type, product_code, quantity, amount, dispensed_at, note)) AS versions,
           min(received_at) AS first_received_at,
           max(received_at) AS last_received_at,
           count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) > 1 AS c_amount,
           count(DISTINCT dispense_type) + max(CASE WHEN dispense_type IS NULL THEN 1 ELSE 0 END) > 1 AS c_dispense_type,
           count(DISTINCT dispensed_at) + max(CASE WHEN dispensed_at IS NULL THEN 1 ELSE 0 END) > 1 AS c_dispensed_at,
           count(DISTINCT note) + max(CASE WHEN note IS NULL THEN 1 ELSE 0 END) > 1 AS c_note,
           count(DISTINCT product_code) + max(CASE WHEN product_code IS NULL THEN 1 ELSE 0 END) > 1 AS c_product_code,
           count(DISTINCT quantity) + max(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) > 1 AS c_quantity,
           count(DISTINCT store_code) + max(CASE WHEN store_code IS NULL THEN 1 ELSE 0 END) > 1 AS c_store_code
    FROM f
    GROUP BY id, vendor
)
SELECT id, vendor, versions, first_received_at, last_received_at,
       list_filter([CASE WHEN c_amount THEN 'amount' END,
                    CASE WHEN c_dispense_type THEN 'dispense_type' END,
                    CASE WHEN c_dispensed_at THEN 'dispensed_at' END,
                    CASE WHEN c_note THEN 'note' END,
                    CASE WHEN c_product_code THEN 'product_code' END,
                    CASE WHEN c_quantity THEN 'quantity' END,
                    CASE WHEN c_store_code THEN 'store_code' END], lambda x: x IS NOT NULL) AS changed_columns
FROM g
WHERE versions >= 2
