SELECT platform, address, response_id, fetched_at, symbol, mcap, price_change_24h, price_change_200d
FROM {{market_documents}}
WHERE platform IS NOT NULL AND address IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY platform, address ORDER BY fetched_at DESC, response_id DESC
) = 1
