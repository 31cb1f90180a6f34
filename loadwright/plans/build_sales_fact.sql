-- every feed row with every status row of its id
SELECT f.*, s.*
FROM dispense_feed f
LEFT JOIN dispense_status s ON s.dispense_id = f.id
