WITH days AS (SELECT DISTINCT pool_id, ts::DATE AS date_ FROM stg_pool_history)
SELECT a.pool_id, a.date_ + 1 AS gap_start, b.date_ - 1 AS gap_end,
    (b.date_ - a.date_ - 1)::INT AS missing_days
FROM days AS a ASOF JOIN days AS b ON a.pool_id = b.pool_id AND a.date_ < b.date_
WHERE b.date_ - a.date_ > 1
