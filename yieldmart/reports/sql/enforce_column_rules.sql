WITH elements AS (
    SELECT * FROM {{data_elements}} WHERE feed = 'history' OR symbol IN ('USDT', 'USDC', 'DAI')
), documents AS (
    SELECT *, 0 AS pos, 'token' AS feed FROM {{market_documents}}
), texts (response_id, pos, feed, field, value, max_length) AS (
    SELECT response_id, pos, feed, unnest(['pool', 'chain', 'project']),
        unnest([pool_id, chain, project]), unnest([36, 30, 50])
    FROM elements WHERE feed = 'pools'
    UNION ALL
    SELECT response_id, pos, feed, 'timestamp', ts::VARCHAR, NULL
    FROM elements WHERE feed = 'history'
    UNION ALL
    SELECT response_id, pos, feed, unnest(['tvlUsd', 'apy']), unnest([tvl_text, apy_text]), NULL
    FROM elements
    UNION ALL
    SELECT response_id, pos, feed, 'symbol', symbol, 10 FROM documents
), numbers (response_id, pos, feed, field, written, stored) AS (
    SELECT response_id, pos, feed, unnest(['tvlUsd', 'apy', 'apyBase', 'apyReward']),
        unnest([tvl_text, apy_text, base_text, reward_text]::DOUBLE[]),
        unnest([tvlusd, apy, apybase, apyreward])
    FROM elements
    UNION ALL
    SELECT response_id, pos, feed,
        unnest(['total_value_locked', 'market_cap', 'fully_diluted_valuation']),
        unnest([tvl, mcap, fdv]), try_cast(round(unnest([tvl, mcap, fdv])) AS BIGINT)
    FROM documents
    UNION ALL
    SELECT response_id, pos, feed, 'market_cap_rank', market_cap_rank,
        try_cast(market_cap_rank AS SMALLINT)
    FROM documents
)
SELECT response_id, pos, field, feed, if(value IS NULL, 'missing', 'too_long') AS reason
FROM texts WHERE value IS NULL OR length(value) > max_length
UNION ALL
SELECT response_id, pos, field, feed, 'out_of_range'
FROM numbers WHERE written IS NOT NULL AND stored IS NULL
