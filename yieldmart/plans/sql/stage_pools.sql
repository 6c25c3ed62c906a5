SELECT response_id, pos, date_trunc('second', fetched_at) AS ts, chain, project, symbol, tvlusd,
    apybase, apyreward, apy,
    CASE
        WHEN addresses IS NULL THEN 'None'
        WHEN len(addresses) = 0 THEN '[]'
        ELSE '[' || array_to_string([coalesce('"' || a || '"', 'None') FOR a IN addresses], ', ')
            || ']'
    END AS rewardtokens,
    pool_id
FROM {{filtered_entries}}
WHERE verdict = 'kept' AND numbers_fit
    AND length(pool_id) <= 36 AND length(chain) <= 30 AND length(project) <= 50
