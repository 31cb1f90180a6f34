-- the newest status at or before two moments of every feed row
WITH feed AS (
    SELECT row_number() OVER () AS n, id, source, batch_id, dispensed_at, received_at FROM dispense_feed
), known AS (
    SELECT n, f.dispensed_at, f.received_at, s.updated_at, s.status_id, lower(trim(s.status)) AS label,
           row_number() OVER (w) AS at_arrival
    FROM feed f JOIN dispense_status s ON s.dispense_id = f.id AND s.updated_at <= f.received_at
    WINDOW w AS (PARTITION BY n ORDER BY s.updated_at DESC, s.status_id DESC NULLS LAST, s.status DESC NULLS LAST)
), dispensed AS (
    SELECT n, label, status_id FROM known WHERE updated_at <= dispensed_at
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY at_arrival) = 1
)
SELECT id, source, batch_id, f.dispensed_at, f.received_at,
       d.label AS dispensed_status, d.status_id AS dispensed_status_id,
       a.label AS arrival_status, a.status_id AS arrival_status_id
FROM feed f LEFT JOIN dispensed d USING (n) LEFT JOIN known a ON a.n = f.n AND a.at_arrival = 1
