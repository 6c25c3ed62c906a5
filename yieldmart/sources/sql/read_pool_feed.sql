SELECT response_id, pos, pool_id, chain, project, symbol, tvl_text::DOUBLE AS tvlusd,
    apy_text::DOUBLE AS apy, base_text::DOUBLE AS apybase, reward_text::DOUBLE AS apyreward,
    addresses AS rewardtokens
FROM {{data_elements}}
WHERE feed = 'pools'
