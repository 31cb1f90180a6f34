-- current status and status row count of every delivered dispense id
WITH f AS (
    SELECT id, count(DISTINCT lower(trim(source))) AS vendors, min(received_at) AS first_received_at
    FROM dispense_feed WHERE id IS NOT NULL GROUP BY id
), ranked AS (
    SELECT dispense_id, status, status_id, updated_at,
           row_number() OVER (PARTITION BY dispense_id
                              ORDER BY updated_at DESC, status_id DESC NULLS LAST, status DESC NULLS LAST,
                                       status_date DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY dispense_id) AS status_rows
    FROM dispense_status WHERE dispense_id IS NOT NULL
)
SELECT f.id, f.vendors, f.first_received_at, lower(trim(r.status)) AS status, r.status_id,
       r.updated_at AS status_at, coalesce(r.status_rows, 0) AS status_rows
FROM f LEFT JOIN ranked r ON r.dispense_id = f.id AND r.rn = 1
