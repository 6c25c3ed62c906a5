SELECT pool_id, date_,
    (SELECT count(*) FROM dds_pool_history AS h WHERE h.pool_id = p.id) AS points,
    (SELECT max(h.date_) FROM dds_pool_history AS h WHERE h.pool_id = p.id) AS last_point,
    CASE
        WHEN id NOT IN (SELECT pool_id FROM dds_pool_history) THEN 'no_history'
        WHEN id NOT IN (
            SELECT pool_id FROM dds_pool_history WHERE date_ = (SELECT max(date_) FROM dds_pools)
        ) THEN 'no_point_on_run_day'
        WHEN pool_id NOT IN (SELECT pool_id FROM dds_pool_tokens) THEN 'no_reward_tokens'
        WHEN pool_id NOT IN (
            SELECT pool_id
            FROM dds_pool_tokens JOIN dds_reward_tokens ON contract_addr = rew_token_addr
        ) THEN 'no_market_data'
        WHEN pool_id IN (SELECT pool_id FROM {{pool_coefficient}} WHERE rating_rows = 0)
            THEN 'unrated'
        ELSE 'rated'
    END AS status
FROM dds_pools AS p
