WITH stored AS (
    SELECT p.pool_id, h.date_, h.tvlusd, h.apy
    FROM (SELECT pool_id, arg_max(id, date_) AS id FROM dds_pools GROUP BY ALL) AS p
    JOIN dds_pool_history AS h ON h.pool_id = p.id
), kinds AS (
    SELECT pool_id, stored_until, CASE
        WHEN stored_until IS NULL OR date_ > stored_until THEN 'new'
        WHEN stored.apy IS NULL THEN 'late'
        WHEN (stored.tvlusd, stored.apy) = (staged.tvlusd, staged.apy) THEN 'known'
        ELSE 'revised'
    END AS kind
    FROM {{daily_series}} AS staged
    LEFT JOIN stored USING (pool_id, date_)
    LEFT JOIN (SELECT pool_id, max(date_) AS stored_until FROM stored GROUP BY ALL) USING (pool_id)
)
SELECT pool_id, stored_until, count(*) FILTER (kind = 'new') AS new_days,
    count(*) FILTER (kind = 'late') AS late_days,
    count(*) FILTER (kind = 'revised') AS revised_days,
    count(*) FILTER (kind = 'known') AS known_days
FROM kinds
GROUP BY ALL
