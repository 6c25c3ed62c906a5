-- The flattened token documents, with their fetch time.
SELECT response_id, fetched_at, fetch_day, platform, address, doc ->> 'symbol' AS symbol,
    (doc ->> '$.market_data.total_value_locked.usd')::DOUBLE AS tvl,
    (doc ->> '$.market_data.mcap_to_tvl_ratio')::DOUBLE AS mcap_to_tvl,
    (doc ->> '$.market_data.fdv_to_tvl_ratio')::DOUBLE AS fdv_to_tvl,
    (doc ->> '$.market_data.market_cap.usd')::DOUBLE AS mcap,
    (doc ->> '$.market_data.market_cap_rank')::BIGINT AS market_cap_rank,
    (doc ->> '$.market_data.fully_diluted_valuation.usd')::DOUBLE AS fdv,
    (doc ->> '$.market_data.price_change_percentage_24h')::DOUBLE AS price_change_24h,
    (doc ->> '$.market_data.price_change_percentage_7d')::DOUBLE AS price_change_7d,
    (doc ->> '$.market_data.price_change_percentage_30d')::DOUBLE AS price_change_30d,
    (doc ->> '$.market_data.price_change_percentage_60d')::DOUBLE AS price_change_60d,
    (doc ->> '$.market_data.price_change_percentage_200d')::DOUBLE AS price_change_200d
FROM {{judged_responses}}
WHERE feed = 'token' AND outcome = 'ok'
