WITH sizes AS (SELECT DISTINCT table_name, rows_checked FROM {{check_keys}})
SELECT table_name, table_name[:3] AS layer, list(column_name ORDER BY column_name) AS column_names,
    0::BIGINT AS rows_when_created, rows_checked AS row_count
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY table_name, rows_checked
