-- versions of each dispense: equal neighbours in order of arrival are one
WITH rows AS (
    SELECT *, lower(trim(source)) AS vendor,
           row_number() OVER (
               PARTITION BY id, lower(trim(source)), received_at
               ORDER BY batch_id DESC, file_name DESC, store_code DESC NULLS LAST, dispense_type DESC NULLS LAST,
                        product_code DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST,
                        dispensed_at DESC NULLS LAST, note DESC NULLS LAST
           ) AS place
    FROM dispense_feed WHERE id IS NOT NULL
), content AS (
    SELECT *, row(store_code, dispense_type, product_code, quantity, amount, dispensed_at, note) AS c
    FROM rows WHERE place = 1
), marked AS (
    SELECT *, lag(c) OVER w IS NOT DISTINCT FROM c AND lag(1) OVER w IS NOT NULL AS same
    FROM content WINDOW w AS (PARTITION BY id, vendor ORDER BY received_at)
)
SELECT id, vendor, CAST(row_number() OVER w AS INTEGER) AS version,
       store_code, dispense_type, product_code, quantity, amount, dispensed_at, note,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM marked WHERE NOT same
WINDOW w AS (PARTITION BY id, vendor ORDER BY received_at)
