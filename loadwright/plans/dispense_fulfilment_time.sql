-- hours from earliest dispensing to first shipped status
WITH shipped AS (
    SELECT dispense_id, min(updated_at) AS first_shipped_at
    FROM dispense_status
    WHERE dispense_id IS NOT NULL
      AND (status_id = 40 OR (status_id IS NULL AND lower(trim(status)) = 'shipped'))
    GROUP BY 1
), dispensed AS (
    SELECT id, min(dispensed_at) AS dispensed_at FROM dispense_feed WHERE id IS NOT NULL GROUP BY 1
)
SELECT d.id, d.dispensed_at, s.first_shipped_at,
       (epoch_us(s.first_shipped_at) - epoch_us(d.dispensed_at)) / 3600000000.0 AS hours_to_ship
FROM dispensed d JOIN shipped s ON d.id = s.dispense_id
