-- every delivered row of the vendor ravenrx, unchanged
SELECT * FROM dispense_feed WHERE lower(trim(source)) = 'ravenrx'
