-- classification of every fact column, in its source and in the fact
WITH rules AS (
    SELECT table_name, column_name, max(list_position(['public', 'sensitive', 'restricted'], lower(trim(tag_value)))) AS strength
    FROM tag_rules WHERE tag_key = 'classification' GROUP BY 1, 2
), fact AS (
    SELECT column_name, 'dispense_feed' AS source_table FROM (DESCRIBE dispense_feed)
    UNION ALL SELECT column_name, 'dispense_status' FROM (DESCRIBE dispense_status)
), ranked AS (
    SELECT f.*, coalesce(c.strength, t.strength) AS source, coalesce(o.strength, c.strength, w.strength) AS own
    FROM fact f
    LEFT JOIN rules c ON c.table_name = source_table AND c.column_name = f.column_name
    LEFT JOIN rules t ON t.table_name = source_table AND t.column_name IS NULL
    LEFT JOIN rules o ON o.table_name = 'sales_fact' AND o.column_name = f.column_name
    LEFT JOIN rules w ON w.table_name = 'sales_fact' AND w.column_name IS NULL
)
SELECT column_name, source_table, ['public', 'sensitive', 'restricted'][source] AS source_classification,
       ['public', 'sensitive', 'restricted'][own] AS classification, coalesce(source, 0) > coalesce(own, 0) AS weaker
FROM ranked
