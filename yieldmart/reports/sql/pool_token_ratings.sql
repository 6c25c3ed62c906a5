SELECT pool_id, rew_token_addr, rating_id, snapshot_date, rated_on, rew_token_coef
FROM dds_pool_tokens LEFT JOIN {{address_ratings}} AS rated USING (rew_token_addr)
