-- every status row, unchanged
SELECT * FROM dispense_status
