-- The history after the daily runs of all fetch days. A snapshot gets a day from the first run
-- that staged it while the snapshot existed.
WITH points AS (
    WITH stg_pool_history AS (FROM {{stage_pool_history}})
    SELECT * FROM {{repaired_points}}
    JOIN (SELECT DISTINCT response_id, fetched_at::DATE AS fetch_day FROM feed_responses)
        USING (response_id)
), stored AS (
    SELECT p.pool_id, p.date_ AS snapshot_date, h.date_, h.tvlusd, h.apy
    FROM dds_pool_history AS h LEFT JOIN dds_pools AS p ON p.id = h.pool_id
), staged AS (
    SELECT pool_id, p.date_ AS snapshot_date, points.date_, points.tvlusd, points.apy
    FROM points JOIN {{snapshots_after_runs}} AS p USING (pool_id)
    WHERE fetch_day >= p.date_ OR NOT is_new
    QUALIFY row_number() OVER (
        PARTITION BY pool_id, p.date_, points.date_ ORDER BY fetch_day, response_id, pos
    ) = 1
)
SELECT * FROM stored
UNION ALL
SELECT * FROM staged ANTI JOIN stored USING (pool_id, snapshot_date, date_)
