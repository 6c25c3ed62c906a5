WITH entries AS (
    FROM {{staged_entries}}
), snapshots AS (
    WITH stg_pools AS (FROM entries WHERE length(project) <= 40)
    SELECT * FROM {{repaired_pools}}
    QUALIFY row_number() OVER (PARTITION BY pool_id, date_ ORDER BY id) = 1
), pairs AS (
    WITH stg_pools AS (FROM entries)
    SELECT DISTINCT pool_id, rew_token_addr,
        rew_token_addr IN (
            SELECT contract_addr FROM {{stage_reward_tokens}} WHERE length(chain) <= 30
        ) AS quoted
    FROM {{reward_mentions}}
), point_days AS (
    SELECT staged.pool_id, ts::DATE AS point_day, max(fetched_at)::DATE AS last_staged
    FROM {{stage_pool_history}} AS staged JOIN feed_responses USING (response_id)
    GROUP BY ALL
)
SELECT pool_id, date_, chain, project AS project_name, symbol, tvlusd, apybase, apyreward, apy,
    (SELECT count(*) FROM point_days WHERE pool_id = s.pool_id AND last_staged >= s.date_)
        AS history_points,
    (SELECT count(*) FROM pairs WHERE pool_id = s.pool_id) AS reward_addresses,
    (SELECT count(*) FROM pairs WHERE pool_id = s.pool_id AND quoted) AS quoted_addresses
FROM snapshots AS s
