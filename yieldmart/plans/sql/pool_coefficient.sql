SELECT pool_id, coalesce(sum(round(rew_token_coef * 120)) / (120 * count(rating_id)), 0)
        AS weight_coef,
    count(DISTINCT rew_token_addr) AS addresses,
    count(DISTINCT rew_token_addr) FILTER (rating_id IS NOT NULL) AS rated_addresses,
    count(rating_id) AS rating_rows
FROM {{pool_token_ratings}}
GROUP BY ALL
