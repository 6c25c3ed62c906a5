WITH keyed (table_name, rows_checked, ids, natural_keys) AS (
    SELECT 'stg_pools', count(*), count(DISTINCT id), count(DISTINCT (pool_id, ts::DATE))
    FROM stg_pools
    UNION ALL
    SELECT 'stg_pool_history', count(*), count(DISTINCT id), count(DISTINCT (pool_id, ts::DATE))
    FROM stg_pool_history
    UNION ALL
    SELECT 'stg_reward_tokens', count(*), count(DISTINCT id), count(DISTINCT contract_addr)
    FROM stg_reward_tokens
    UNION ALL
    SELECT 'dds_stable_symbols', count(*), count(DISTINCT id), count(DISTINCT symbol)
    FROM dds_stable_symbols
    UNION ALL
    SELECT 'dds_chains', count(*), count(DISTINCT id), count(DISTINCT chain) FROM dds_chains
    UNION ALL
    SELECT 'dds_projects', count(*), count(DISTINCT id), count(DISTINCT project_name)
    FROM dds_projects
    UNION ALL
    SELECT 'dds_pools', count(*), count(DISTINCT id), count(DISTINCT (pool_id, date_))
    FROM dds_pools
    UNION ALL
    SELECT 'dds_pool_history', count(*), count(DISTINCT id), count(DISTINCT (pool_id, date_))
    FROM dds_pool_history
    UNION ALL
    SELECT 'dds_reward_tokens', count(*), count(DISTINCT id), count(DISTINCT (contract_addr, date_))
    FROM dds_reward_tokens
    UNION ALL
    SELECT 'dds_pool_tokens', count(*), count(DISTINCT id),
        count(DISTINCT (pool_id, rew_token_addr))
    FROM dds_pool_tokens
)
SELECT table_name, unnest(['id', 'natural']) AS check_name, rows_checked,
    rows_checked - unnest([ids, natural_keys]) AS violations
FROM keyed
UNION ALL
SELECT 'dds_pools', 'chain_id', count(*),
    count(*) FILTER (chain_id NOT IN (SELECT id FROM dds_chains))
FROM dds_pools
UNION ALL
SELECT 'dds_pools', 'project_id', count(*),
    count(*) FILTER (project_id NOT IN (SELECT id FROM dds_projects))
FROM dds_pools
UNION ALL
SELECT 'dds_pools', 'symbol_id', count(*),
    count(*) FILTER (symbol_id NOT IN (SELECT id FROM dds_stable_symbols))
FROM dds_pools
UNION ALL
SELECT 'dds_pool_history', 'pool_id', count(*),
    count(*) FILTER (pool_id NOT IN (SELECT id FROM dds_pools))
FROM dds_pool_history
UNION ALL
SELECT 'dds_reward_tokens', 'chain', count(*),
    count(*) FILTER (chain NOT IN (SELECT id FROM dds_chains))
FROM dds_reward_tokens
UNION ALL
SELECT 'dds_token_ratings', 'rew_token_id', count(*),
    count(*) FILTER (rew_token_id NOT IN (SELECT id FROM dds_reward_tokens))
FROM dds_token_ratings
