SELECT response_id, pos, pool_id, ts, tvl_text::DOUBLE AS tvlusd, apy_text::DOUBLE AS apy,
    base_text::DOUBLE AS apybase, reward_text::DOUBLE AS apyreward
FROM {{data_elements}}
WHERE feed = 'history'
