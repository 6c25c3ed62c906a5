WITH typed AS (
    SELECT fetch_day, symbol, chain, address AS contract_addr,
        try_cast(round(coalesce(tvl, -1)) AS BIGINT) AS tvl,
        try_cast(coalesce(mcap_to_tvl, -1) AS FLOAT) AS mcap_to_tvl,
        try_cast(coalesce(fdv_to_tvl, -1) AS FLOAT) AS fdv_to_tvl,
        try_cast(round(coalesce(mcap, -1)) AS BIGINT) AS mcap,
        try_cast(coalesce(market_cap_rank, -1) AS SMALLINT) AS market_cap_rank,
        try_cast(round(coalesce(fdv, -1)) AS BIGINT) AS fdv,
        try_cast(ifnull(COLUMNS('price_change_.*'), 0) AS FLOAT) AS '\0'
    FROM {{offered_tokens}}
)
SELECT * FROM typed WHERE length(symbol) <= 10 AND COLUMNS(*) IS NOT NULL
