-- structure documents delivered more than once with identical bodies
SELECT min(payload_id) AS first_payload_id, list_sort(list(payload_id)) AS payload_ids,
       count(*) AS copies, min(received_at) AS first_received_at
FROM org_payloads
GROUP BY body
HAVING count(*) >= 2
