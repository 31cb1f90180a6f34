-- latest delivered row per CSV id, plus every row without an id
SELECT id, name, date, amount, category, note, batch_id, file_name, received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, batch_id DESC, file_name DESC,
                                 name DESC NULLS LAST, date DESC NULLS LAST, amount DESC NULLS LAST,
                                 category DESC NULLS LAST, note DESC NULLS LAST) AS rn
    FROM csv_batch_rows WHERE id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT id, name, date, amount, category, note, batch_id, file_name, received_at
FROM csv_batch_rows WHERE id IS NULL
