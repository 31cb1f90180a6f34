-- status rows whose dispense id no feed row carries
SELECT dispense_id, count(*) AS status_rows, min(updated_at) AS first_update, max(updated_at) AS last_update
FROM dispense_status s
WHERE dispense_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dispense_feed f WHERE f.id = s.dispense_id)
GROUP BY dispense_id
