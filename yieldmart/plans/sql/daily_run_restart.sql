WITH days AS (
    SELECT DISTINCT fetched_at::DATE AS run_day FROM feed_responses
), stg_pools AS (
    FROM {{staged_entries}}
), stg_reward_tokens AS (
    FROM {{stage_reward_tokens}} WHERE length(chain) <= 30
), tokens AS (
    SELECT mcap, NULL::DATE AS loaded_on FROM dds_reward_tokens
    UNION ALL
    SELECT arg_min(mcap, chain), fetch_day
    FROM stg_reward_tokens AS s
    ANTI JOIN dds_reward_tokens AS t ON t.contract_addr = s.contract_addr AND t.date_ = fetch_day
    GROUP BY contract_addr, fetch_day
), ratings AS (
    SELECT mcap
    FROM dds_token_ratings AS r LEFT JOIN dds_reward_tokens AS t ON t.id = r.rew_token_id
    WHERE r.date_ NOT IN (FROM days)
    UNION ALL
    SELECT mcap FROM tokens JOIN days ON loaded_on IS NULL OR loaded_on <= run_day
), stored_rows (table_name, dollars) AS (
    SELECT if(dimension = 'symbol', 'dds_stable_symbols', 'dds_' || dimension || 's'), NULL::BIGINT
    FROM {{merged_names}}
    UNION ALL SELECT 'dds_pools', tvlusd FROM {{merged_pool_snapshots}}
    UNION ALL SELECT 'dds_pool_history', tvlusd FROM {{history_after_runs}}
    UNION ALL SELECT 'dds_reward_tokens', mcap FROM tokens
    UNION ALL SELECT 'dds_pool_tokens', NULL FROM {{load_pool_token_bridge}}
    UNION ALL SELECT 'dds_token_ratings', NULL FROM ratings
    UNION ALL SELECT 'pool_yield_mart', tvlusd FROM {{mart_after_runs}}
    UNION ALL SELECT 'reward_token_mart', mcap FROM ratings WHERE mcap IS NOT NULL
), all_tables (name) AS (
    SELECT unnest([
        'stg_pools', 'stg_pool_history', 'stg_reward_tokens', 'dds_stable_symbols', 'dds_chains',
        'dds_projects', 'dds_pools', 'dds_pool_history', 'dds_reward_tokens', 'dds_pool_tokens',
        'dds_token_ratings', 'pool_yield_mart', 'reward_token_mart'
    ])
)
SELECT name AS table_name, count(stored_rows.table_name) AS row_count,
    sum(dollars)::DECIMAL(38, 0) AS usd_total
FROM all_tables LEFT JOIN stored_rows ON stored_rows.table_name = name
GROUP BY name
