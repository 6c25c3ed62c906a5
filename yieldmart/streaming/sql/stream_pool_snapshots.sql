WITH stg_pools AS (FROM {{stage_pools}} WHERE length(project) <= 40)
SELECT pool_id, date_, chain, project, symbol, tvlusd, apybase, apyreward, apy
FROM {{repaired_pools}}
QUALIFY row_number() OVER (PARTITION BY pool_id, date_ ORDER BY response_id, pos) = 1
