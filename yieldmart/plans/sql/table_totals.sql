-- The size and control totals of each core table and of both marts.
WITH figures (table_name, id, usd, coef) AS (
    SELECT 'dds_stable_symbols', id, NULL::BIGINT, NULL::DOUBLE FROM dds_stable_symbols
    UNION ALL SELECT 'dds_chains', id, NULL, NULL FROM dds_chains
    UNION ALL SELECT 'dds_projects', id, NULL, NULL FROM dds_projects
    UNION ALL SELECT 'dds_pools', id, tvlusd, NULL FROM dds_pools
    UNION ALL SELECT 'dds_pool_history', id, tvlusd, NULL FROM dds_pool_history
    UNION ALL SELECT 'dds_reward_tokens', id, mcap, NULL FROM dds_reward_tokens
    UNION ALL SELECT 'dds_pool_tokens', id, NULL, NULL FROM dds_pool_tokens
    UNION ALL SELECT 'dds_token_ratings', id, NULL, NULL FROM dds_token_ratings
    UNION ALL SELECT 'pool_yield_mart', NULL, tvlusd, apyreward_coef FROM {{pool_yield_mart}}
    UNION ALL SELECT 'reward_token_mart', id, mcap, rew_token_coef FROM {{reward_token_mart}}
), names AS (
    SELECT unnest([
        'dds_stable_symbols', 'dds_chains', 'dds_projects', 'dds_pools', 'dds_pool_history',
        'dds_reward_tokens', 'dds_pool_tokens', 'dds_token_ratings', 'pool_yield_mart',
        'reward_token_mart'
    ]) AS table_name
)
SELECT table_name, count(figures.table_name) AS row_count, sum(id)::DECIMAL(38, 0) AS id_total,
    sum(usd)::DECIMAL(38, 0) AS usd_total, sum(coef) AS coef_total
FROM names LEFT JOIN figures USING (table_name)
GROUP BY table_name
