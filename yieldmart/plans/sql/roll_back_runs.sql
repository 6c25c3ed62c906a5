WITH good AS (
    SELECT coalesce(list(DISTINCT date_ ORDER BY date_ DESC)[3], 'infinity') AS good_day
    FROM dds_pools
), pools AS MATERIALIZED (
    SELECT p.*, date_ > good_day AS goes FROM dds_pools AS p, good
), tokens AS MATERIALIZED (
    SELECT t.*, date_ > good_day AS goes FROM dds_reward_tokens AS t, good
), kept_points AS MATERIALIZED (
    SELECT h.* FROM dds_pool_history AS h, good
    WHERE date_ <= good_day AND pool_id NOT IN (SELECT id FROM pools WHERE goes)
), kept_ratings AS MATERIALIZED (
    SELECT r.* FROM dds_token_ratings AS r, good
    WHERE date_ <= good_day AND rew_token_id NOT IN (SELECT id FROM tokens WHERE goes)
)
SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
    later.id_total, later.usd_total, later.coef_total
FROM {{table_totals}} AS earlier
JOIN (
    WITH dds_pools AS (SELECT * EXCLUDE (goes) FROM pools WHERE NOT goes),
        dds_reward_tokens AS (SELECT * EXCLUDE (goes) FROM tokens WHERE NOT goes),
        dds_pool_history AS (FROM kept_points),
        dds_token_ratings AS (FROM kept_ratings)
    FROM {{table_totals}}
) AS later USING (table_name)
