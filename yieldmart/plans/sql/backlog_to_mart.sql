WITH merged_history AS (
    SELECT {'pool': pool_id, 'day': snapshot_date} AS pool_id, date_, tvlusd, apy
    FROM {{load_pool_history}}
), lags AS (
    WITH dds_pool_history AS (FROM merged_history) FROM {{history_lags}}
), merged_bridge AS (
    FROM {{load_pool_token_bridge}}
), coefficients AS (
    WITH dds_pool_tokens AS (FROM merged_bridge) FROM {{pool_coefficient}}
)
SELECT pool_id, project_name, symbol, chain, p.tvlusd, p.apy, apybase, apyreward,
    weight_coef AS apyreward_coef, apyreward * weight_coef AS apyreward_weighted,
    apybase + apyreward * weight_coef AS apy_weighted, p.date_, COLUMNS('lag')
FROM {{merged_pool_snapshots}} AS p
JOIN coefficients USING (pool_id)
JOIN lags ON snapshot_id.pool = p.pool_id AND snapshot_id.day = p.date_
WHERE lags.date_ = (SELECT max(ts)::DATE FROM stg_pools)
    AND (project_name || symbol || chain) IS NOT NULL
