WITH overrides (chain, platform) AS (
    VALUES ('Arbitrum', 'arbitrum-one'), ('Polygon', 'polygon-pos'),
        ('BSC', 'binance-smart-chain'), ('Tron', 'tron')
), last_lists AS (
    SELECT max(response_id)
    FROM {{judged_responses}}
    WHERE feed = 'platforms' AND outcome = 'ok'
    GROUP BY fetch_day
)
SELECT fetch_day, chain, arg_max(platform, pos) AS platform
FROM {{read_platform_feed}}
WHERE response_id IN (FROM last_lists) AND platform != ''
    AND chain NOT IN (SELECT chain FROM overrides)
GROUP BY ALL
UNION
SELECT fetched_at::DATE, overrides.* FROM feed_responses, overrides
