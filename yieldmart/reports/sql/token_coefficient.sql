SELECT id AS rating_id, rew_token_id,
    (list_dot_product(
        [stability_24h, stability_7d, stability_30d, stability_60d, stability_200d]::DOUBLE[],
        [1, 2, 3, 4, 5]
    ) / 15 - 1) / 4 AS stability_score,
    (mcap_rating - 1) / 4 AS mcap_score,
    (stability_score + mcap_score) / 2 AS rew_token_coef
FROM dds_token_ratings
