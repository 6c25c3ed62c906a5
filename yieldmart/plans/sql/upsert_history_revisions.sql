WITH newest AS (
    SELECT * FROM {{repaired_points}}
    QUALIFY row_number() OVER (PARTITION BY pool_id, date_ ORDER BY id DESC) = 1
), incoming AS (
    SELECT p.id AS pool_id, n.date_, n.tvlusd, n.apy, n.apybase, n.apyreward
    FROM newest AS n JOIN dds_pools AS p USING (pool_id)
)
SELECT pool_id AS snapshot_id, date_, n.tvlusd, n.apy, n.apybase, n.apyreward, CASE
    WHEN h.id IS NULL THEN 'inserted'
    WHEN (n.tvlusd, n.apy, n.apybase, n.apyreward) = (h.tvlusd, h.apy, h.apybase, h.apyreward)
        THEN 'unchanged'
    ELSE 'updated'
END AS action
FROM incoming AS n LEFT JOIN dds_pool_history AS h USING (pool_id, date_)
UNION ALL
SELECT * EXCLUDE (id), 'unchanged' FROM dds_pool_history ANTI JOIN incoming USING (pool_id, date_)
