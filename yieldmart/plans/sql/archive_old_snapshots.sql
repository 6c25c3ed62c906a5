WITH cutoff AS (
    SELECT max(date_) - 3 FROM dds_pools
), pools AS (
    SELECT id, date_ < (FROM cutoff) AND date_ < max(date_) OVER (PARTITION BY pool_id) AS moves
    FROM dds_pools
), tokens AS (
    SELECT id,
        date_ < (FROM cutoff) AND date_ < max(date_) OVER (PARTITION BY contract_addr) AS moves
    FROM dds_reward_tokens
), fates (table_name, id, moves) AS (
    SELECT 'dds_pools', * FROM pools
    UNION ALL SELECT 'dds_reward_tokens', * FROM tokens
    UNION ALL SELECT 'dds_pool_history', h.id, moves
    FROM dds_pool_history AS h LEFT JOIN pools ON pools.id = h.pool_id
    UNION ALL SELECT 'dds_token_ratings', r.id, moves
    FROM dds_token_ratings AS r LEFT JOIN tokens ON tokens.id = r.rew_token_id
)
SELECT table_name, id, coalesce(moves, false) AS archived FROM fates
