WITH means AS (
    SELECT id, avg(rew_token_coef) AS mean
    FROM {{reward_mentions}} AS mentions JOIN {{address_ratings}} AS rated USING (rew_token_addr)
    GROUP BY ALL
)
SELECT id, pool_id, ts, coalesce(mean, 0) AS apyreward_coef,
    apybase + apyreward * apyreward_coef AS apy_weighted
FROM {{repaired_pools}} AS pools LEFT JOIN means USING (id)
