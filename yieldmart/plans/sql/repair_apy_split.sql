SELECT 'stg_pools' AS table_name, id, new.apy, new.apybase, new.apyreward,
    (new.apybase, new.apyreward) != (old.apybase, old.apyreward) AS changed
FROM {{repaired_pools}} AS new JOIN stg_pools AS old USING (id)
UNION ALL
SELECT 'stg_pool_history', id, new.apy, new.apybase, new.apyreward,
    (new.apybase, new.apyreward) != (old.apybase, old.apyreward)
FROM {{repaired_points}} AS new JOIN stg_pool_history AS old USING (id)
