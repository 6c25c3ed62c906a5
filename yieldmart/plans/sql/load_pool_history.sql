WITH stored AS (
    SELECT p.pool_id, p.date_ AS snapshot_date, h.* EXCLUDE (id, pool_id)
    FROM dds_pool_history AS h JOIN dds_pools AS p ON p.id = h.pool_id
), staged AS (
    SELECT pool_id, p.date_ AS snapshot_date, s.date_, s.tvlusd, s.apy, s.apybase, s.apyreward
    FROM {{daily_series}} AS s JOIN {{merged_pool_snapshots}} AS p USING (pool_id)
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT *, true FROM staged ANTI JOIN stored USING (pool_id, snapshot_date, date_)
