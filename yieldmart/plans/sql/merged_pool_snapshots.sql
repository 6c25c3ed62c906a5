-- The pool snapshots after the core load, without the ids that it is free to choose.
WITH staged AS (
    SELECT * FROM {{repaired_pools}}
    WHERE length(symbol) <= 4 AND length(chain) <= 30 AND length(project) <= 40
    QUALIFY row_number() OVER (PARTITION BY pool_id, date_ ORDER BY id) = 1
)
SELECT p.id, pool_id, date_, chain, project_name, symbol, tvlusd, apybase, apyreward, apy,
    false AS is_new
FROM {{named_snapshots}} AS p
UNION ALL
SELECT NULL, pool_id, date_, chain, project, symbol, tvlusd, apybase, apyreward, apy, true
FROM staged ANTI JOIN dds_pools USING (pool_id, date_)
