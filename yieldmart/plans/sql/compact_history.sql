SELECT p.pool_id, h.date_, h.tvlusd, h.apy, h.apybase, h.apyreward, p.date_ AS source_snapshot,
    count(*) OVER pool_day AS copies,
    count(DISTINCT (h.tvlusd, h.apy, h.apybase, h.apyreward)) OVER pool_day AS variants
FROM dds_pool_history AS h JOIN dds_pools AS p ON p.id = h.pool_id
WINDOW pool_day AS (PARTITION BY p.pool_id, h.date_)
QUALIFY p.date_ = max(p.date_) OVER pool_day
