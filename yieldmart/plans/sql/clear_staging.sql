SELECT table_name, row_count AS rows_before, 0::BIGINT AS rows_cleared_to, column_names,
    row_count AS rows_reloaded
FROM {{create_warehouse}}
WHERE layer = 'stg'
