WITH projects AS (
    SELECT pool_id, arg_max(project, id) AS project FROM stg_pools GROUP BY ALL
), points AS (
    SELECT old.pool_id, abs(new.apy - new.apybase - new.apyreward) AS residual, CASE
        WHEN old.apybase = -1 THEN if(old.apyreward = -1, 'both_missing', 'base_missing')
        ELSE if(old.apyreward = -1, 'reward_missing', 'complete')
    END AS pattern
    FROM stg_pool_history AS old JOIN {{repaired_points}} AS new USING (id)
)
SELECT project, pattern, count(*) AS points, count(DISTINCT pool_id) AS pools,
    count(*) FILTER (residual > 0) AS mismatched, avg(residual) AS mean_residual
FROM points LEFT JOIN projects USING (pool_id)
GROUP BY ALL
