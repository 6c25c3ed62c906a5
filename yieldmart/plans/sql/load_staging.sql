WITH days AS (
    SELECT DISTINCT response_id, fetched_at::DATE AS fetch_day FROM feed_responses
), tally (fetch_day, table_name, offered, staged) AS (
    SELECT fetch_day, unnest(['stg_pools', 'stg_pool_history', 'stg_reward_tokens']), 0, 0 FROM days
    UNION ALL
    SELECT fetch_day, 'stg_pools', 1, 0 FROM {{filtered_entries}} WHERE verdict = 'kept'
    UNION ALL
    SELECT ts::DATE, 'stg_pools', 0, 1 FROM {{stage_pools}}
    UNION ALL
    SELECT fetch_day, 'stg_pool_history', 1, 0 FROM {{offered_points}}
    UNION ALL
    SELECT fetch_day, 'stg_pool_history', 0, 1
    FROM {{stage_pool_history}} AS staged JOIN days USING (response_id)
    UNION ALL
    SELECT fetch_day, 'stg_reward_tokens', 1, 0 FROM {{offered_tokens}}
    UNION ALL
    SELECT fetch_day, 'stg_reward_tokens', 0, 1 FROM {{stage_reward_tokens}}
)
SELECT fetch_day, table_name, sum(offered)::BIGINT AS rows_offered,
    sum(staged)::BIGINT AS rows_staged, sum(offered - staged)::BIGINT AS rows_rejected
FROM tally
GROUP BY ALL
