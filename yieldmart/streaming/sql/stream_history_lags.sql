WITH dds_pool_history AS (FROM {{daily_series}})
SELECT snapshot_id AS pool_id, count(*) OVER series AS points, * EXCLUDE (snapshot_id)
FROM {{history_lags}}
WINDOW series AS (PARTITION BY snapshot_id)
QUALIFY date_ = max(date_) OVER series
