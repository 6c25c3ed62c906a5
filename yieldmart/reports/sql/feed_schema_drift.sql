WITH usable AS (
    FROM {{judged_responses}} WHERE outcome = 'ok'
), candidates (fetch_day, kind, item) AS (
    SELECT fetch_day, if(feed = 'pools', 'pool', 'point'), unnest(json_extract(doc, '$.data[*]'))
    FROM usable WHERE feed IN ('pools', 'history')
    UNION ALL SELECT fetch_day, 'platform', unnest(json_extract(doc, '$[*]'))
    FROM usable WHERE feed = 'platforms'
    UNION ALL SELECT fetch_day, 'token', doc FROM usable WHERE feed = 'token'
    UNION ALL SELECT fetch_day, 'market_data', doc -> 'market_data' FROM usable WHERE feed = 'token'
), layouts (kind, wanted) AS (
    VALUES
    ('pool', [
        'pool', 'chain', 'project', 'symbol', 'tvlUsd', 'apy', 'apyBase', 'apyReward',
        'rewardTokens'
    ]),
    ('point', ['timestamp', 'tvlUsd', 'apy', 'apyBase', 'apyReward']),
    ('platform', ['id', 'name']),
    ('token', ['symbol', 'market_data']),
    ('market_data', [
        'total_value_locked', 'market_cap', 'fully_diluted_valuation', 'market_cap_rank',
        'mcap_to_tvl_ratio', 'fdv_to_tvl_ratio', 'price_change_percentage_24h',
        'price_change_percentage_7d', 'price_change_percentage_30d', 'price_change_percentage_60d',
        'price_change_percentage_200d'
    ])
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(item) || wanted)) AS field
    FROM candidates JOIN layouts USING (kind)
    WHERE json_type(item) = 'OBJECT'
), typed AS (
    SELECT *, lower(json_type(item, '$."' || field || '"')) AS found FROM fields
)
SELECT fetch_day, kind, field, CASE
    WHEN found IN ('bigint', 'ubigint', 'double') THEN 'number'
    WHEN found = 'varchar' THEN 'string'
    ELSE coalesce(found, 'absent')
END AS json_type, list_contains(wanted, field) AS expected, count(*) AS objects
FROM typed
GROUP BY ALL
