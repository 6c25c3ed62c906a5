-- The elements of every successful pool list and history series, with their measures as written
-- and as they would be stored.
WITH elements AS (
    SELECT response_id, fetched_at, fetch_day, feed, pool_id AS requested_pool,
        generate_subscripts(items, 1)::INT - 1 AS pos, unnest(items) AS item
    FROM (SELECT *, json_extract(doc, '$.data[*]') AS items FROM {{judged_responses}})
    WHERE feed IN ('pools', 'history') AND outcome = 'ok'
)
SELECT response_id, fetched_at, fetch_day, feed, pos,
    if(feed = 'pools', item ->> 'pool', requested_pool) AS pool_id,
    item ->> 'chain' AS chain,
    item ->> 'project' AS project,
    item ->> 'symbol' AS symbol,
    from_json(item -> 'rewardTokens', '["VARCHAR"]') AS addresses,
    try_cast(regexp_replace(item ->> 'timestamp', '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS ts,
    item ->> 'tvlUsd' AS tvl_text,
    if(isfinite(try_cast(item ->> 'apy' AS DOUBLE)), item ->> 'apy', NULL) AS apy_text,
    item ->> 'apyBase' AS base_text,
    item ->> 'apyReward' AS reward_text,
    try_cast(try_cast(tvl_text AS DECIMAL(38, 0)) AS BIGINT) AS tvlusd,
    try_cast(round(try_cast(apy_text AS DECIMAL(38, 20)), 5) AS DECIMAL(8, 5)) AS apy,
    try_cast(round(try_cast(coalesce(base_text, '-1') AS DECIMAL(38, 20)), 5) AS DECIMAL(8, 5))
        AS apybase,
    try_cast(round(try_cast(coalesce(reward_text, '-1') AS DECIMAL(38, 20)), 5) AS DECIMAL(8, 5))
        AS apyreward,
    list_count([tvlusd, apy, apybase, apyreward]) = 4 AS numbers_fit
FROM elements
