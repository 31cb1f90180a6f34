-- consecutive status pairs within a dispense's history
WITH s AS (
    SELECT DISTINCT * FROM dispense_status WHERE dispense_id IS NOT NULL
), o AS (
    SELECT lower(trim(status)) AS from_status,
           lead(lower(trim(status))) OVER w AS to_status,
           lead(1) OVER w AS has_next
    FROM s
    WINDOW w AS (PARTITION BY dispense_id
                 ORDER BY updated_at, status_id NULLS FIRST, lower(trim(status)) NULLS FIRST)
)
SELECT from_status, to_status, count(*) AS transitions
FROM o WHERE has_next IS NOT NULL
GROUP BY 1, 2
