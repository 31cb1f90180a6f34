-- the first extract holds the items; the second adds the changes
SELECT *, 1 AS run, false AS below_cursor FROM billing_items
UNION ALL BY NAME
SELECT *, 2 AS run, erdat < (SELECT max(erdat) FROM billing_items) AS below_cursor FROM billing_changes
