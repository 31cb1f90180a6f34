-- every delivered CSV row with its parsed date and failed rules
WITH d AS (
    SELECT *, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(trim(date), '0000') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND NOT ends_with(trim(date), '0000') THEN CAST(try_strptime(trim(date), '%d/%m/%Y') AS DATE) END AS parsed_date
    FROM csv_batch_rows
)
SELECT *, list_filter([CASE WHEN id IS NULL THEN 'missing_id' END,
                       CASE WHEN parsed_date IS NULL THEN 'bad_date' END,
                       CASE WHEN amount IS NULL THEN 'missing_amount' END], lambda x: x IS NOT NULL) AS reasons
FROM d
