WITH tally (table_name, is_new) AS (
    SELECT if(dimension = 'symbol', 'dds_stable_symbols', 'dds_' || dimension || 's'),
        stored_id IS NULL
    FROM {{merged_names}}
    UNION ALL SELECT 'dds_pools', is_new FROM {{merged_pool_snapshots}}
    UNION ALL SELECT 'dds_pool_history', false FROM dds_pool_history
    UNION ALL SELECT 'dds_pool_history', true FROM {{load_pool_history}} WHERE is_new
    UNION ALL SELECT 'dds_reward_tokens', is_new FROM {{merged_token_snapshots}}
    UNION ALL SELECT 'dds_pool_tokens', is_new FROM {{load_pool_token_bridge}}
    UNION ALL
    SELECT unnest([
        'dds_stable_symbols', 'dds_chains', 'dds_projects', 'dds_pools', 'dds_pool_history',
        'dds_reward_tokens', 'dds_pool_tokens'
    ]), NULL
)
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added, count(is_new) AS rows_after
FROM tally
GROUP BY ALL
