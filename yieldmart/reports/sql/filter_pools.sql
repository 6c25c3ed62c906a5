SELECT response_id, pos, fetch_day, pool_id, symbol, tvl_text::DOUBLE AS tvlusd,
    apy_text::DOUBLE AS apy, base_text::DOUBLE AS apybase, reward_text::DOUBLE AS apyreward
FROM {{filtered_entries}}
WHERE verdict = 'kept'
