WITH listed AS (
    SELECT fetch_day, chain, pool_id, unnest([coalesce(a, 'None') FOR a IN addresses]) AS address
    FROM {{filtered_entries}}
    WHERE verdict = 'kept' AND chain IS NOT NULL
)
SELECT fetch_day, chain, address, coalesce(ids.platform, '') AS platform,
    coalesce(ids.platform, '') || '/contract/' || address AS request_key,
    count(DISTINCT pool_id) AS pools
FROM listed LEFT JOIN {{platform_map}} AS ids USING (fetch_day, chain)
GROUP BY ALL
