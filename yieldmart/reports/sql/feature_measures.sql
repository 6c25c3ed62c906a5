-- Every token snapshot as one row per feature, with the signed figure behind it.
SELECT id AS rew_token_id, date_ AS snapshot_date,
    unnest(['24h', '7d', '30d', '60d', '200d', 'mcap']) AS feature,
    unnest([
        price_change_24h::DOUBLE, price_change_7d, price_change_30d, price_change_60d,
        price_change_200d, greatest(mcap, 0)
    ]) AS measure
FROM dds_reward_tokens
