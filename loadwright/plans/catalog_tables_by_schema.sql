-- remote tables per catalog, schema and type with domain and vendor of the schema name
SELECT table_catalog, table_schema, table_type,
       CASE WHEN contains(table_schema, '_') THEN split_part(table_schema, '_', 2) ELSE '' END AS domain,
       string_split(table_schema, '_')[-1] AS vendor,
       count(*) AS tables
FROM catalog_tables
GROUP BY 1, 2, 3
