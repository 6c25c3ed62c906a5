-- The main mart after the daily runs of all fetch days, without the columns that depend on fits.
WITH series AS (
    SELECT {'pool': pool_id, 'day': snapshot_date} AS pool_id, date_, tvlusd, apy
    FROM {{history_after_runs}}
), lags AS (
    WITH dds_pool_history AS (FROM series) FROM {{history_lags}}
)
SELECT pool_id, project_name, symbol, chain, p.tvlusd, p.apy, apybase, apyreward, p.date_,
    COLUMNS('lag')
FROM {{snapshots_after_runs}} AS p
JOIN lags ON snapshot_id.pool = p.pool_id AND snapshot_id.day = p.date_
WHERE lags.date_ = (SELECT max(fetched_at)::DATE FROM feed_responses)
    AND pool_id IN (SELECT pool_id FROM {{bridge_after_runs}})
    AND (project_name || symbol || chain) IS NOT NULL
