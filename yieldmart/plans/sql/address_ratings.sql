-- Every rating row of a stored token snapshot, with its address and coefficient.
SELECT contract_addr AS rew_token_addr, rating_id, t.date_ AS snapshot_date, r.date_ AS rated_on,
    rew_token_coef
FROM {{token_coefficient}} AS c
JOIN dds_token_ratings AS r ON r.id = c.rating_id
JOIN dds_reward_tokens AS t ON t.id = c.rew_token_id
