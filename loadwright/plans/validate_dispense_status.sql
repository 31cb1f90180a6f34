-- every status row with the rules it fails
WITH ids AS (
    SELECT DISTINCT id FROM dispense_feed WHERE id IS NOT NULL
), s AS (
    SELECT d.*,
           row_number() OVER (PARTITION BY dispense_id, status, status_id, status_date, updated_at) AS copy_no,
           CASE status_id WHEN 10 THEN 'received' WHEN 20 THEN 'in review' WHEN 25 THEN 'awaiting authorization'
                          WHEN 30 THEN 'filled' WHEN 40 THEN 'shipped' WHEN 90 THEN 'cancelled' END AS expected,
           lower(trim(status)) AS label,
           ids.id AS known
    FROM dispense_status d LEFT JOIN ids ON ids.id = d.dispense_id
)
SELECT dispense_id, status, status_id, status_date, updated_at,
       list_filter([CASE WHEN dispense_id IS NULL THEN 'missing_key' END,
                    CASE WHEN dispense_id IS NOT NULL AND known IS NULL THEN 'unknown_dispense' END,
                    CASE WHEN expected IS NULL THEN 'unknown_code' END,
                    CASE WHEN expected IS NOT NULL AND (label IS NULL OR label <> expected) THEN 'label_mismatch' END,
                    CASE WHEN status_date IS DISTINCT FROM CAST(updated_at AT TIME ZONE 'UTC' AS DATE) THEN 'date_mismatch' END,
                    CASE WHEN copy_no > 1 THEN 'repeated' END], lambda x: x IS NOT NULL) AS reasons
FROM s
