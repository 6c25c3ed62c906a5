SELECT pool_id, rew_token_addr, bool_and(staged) AS is_new
FROM (
    SELECT pool_id, rew_token_addr, false AS staged FROM dds_pool_tokens
    UNION ALL
    SELECT pool_id, rew_token_addr, true FROM {{reward_mentions}}
)
GROUP BY ALL
