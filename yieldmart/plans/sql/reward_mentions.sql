-- The distinct addresses in the reward list of each staged pool row.
SELECT DISTINCT id, pool_id,
    unnest(string_split(regexp_replace(rewardtokens, '[]" []', '', 'g'), ',')) AS rew_token_addr
FROM stg_pools
WHERE rewardtokens NOT IN ('None', '[]')
