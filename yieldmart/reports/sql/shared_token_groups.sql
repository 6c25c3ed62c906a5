WITH RECURSIVE pairs AS (
    SELECT * FROM dds_pool_tokens WHERE rew_token_addr NOT IN ('None', '')
), links AS (
    SELECT DISTINCT a.pool_id, b.pool_id AS neighbour
    FROM pairs AS a JOIN pairs AS b USING (rew_token_addr)
), reached (pool_id, origin) AS (
    SELECT pool_id, pool_id
    FROM dds_pool_tokens
    WHERE pool_id NOT IN (SELECT pool_id FROM links WHERE neighbour < pool_id)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (pool_id) WHERE origin < neighbour
), members AS (
    SELECT pool_id, min(origin) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT pool_id) AS group_pools,
        count(DISTINCT rew_token_addr) AS group_tokens
    FROM members LEFT JOIN pairs USING (pool_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
