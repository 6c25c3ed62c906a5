WITH shares AS (
    SELECT rew_token_addr, chain_id, tvlusd,
        tvlusd * apyreward::DOUBLE / 100 / count(*) OVER (PARTITION BY pool_id) AS share
    FROM dds_pools JOIN dds_pool_tokens USING (pool_id)
    WHERE date_ = (SELECT max(date_) FROM dds_pools)
), market AS (
    SELECT contract_addr AS rew_token_addr, arg_max(mcap, date_) AS latest
    FROM dds_reward_tokens
    GROUP BY ALL
)
SELECT rew_token_addr, count(*) AS pools, count(DISTINCT chain_id) AS chains,
    sum(shares.tvlusd)::DECIMAL(38, 0) AS tvlusd, sum(share) AS yearly_reward_usd,
    if(latest >= 0, latest, NULL) AS mcap,
    if(latest > 0, sum(share) / latest, NULL) AS reward_to_mcap
FROM shares LEFT JOIN market USING (rew_token_addr)
GROUP BY rew_token_addr, latest
