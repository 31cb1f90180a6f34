-- dispense ids used by at least two vendors
SELECT id, list_sort(list(DISTINCT vendor)) AS vendors, count(*) AS rows
FROM (SELECT id, lower(trim(source)) AS vendor FROM dispense_feed WHERE id IS NOT NULL AND source IS NOT NULL)
GROUP BY id
HAVING count(DISTINCT vendor) >= 2
