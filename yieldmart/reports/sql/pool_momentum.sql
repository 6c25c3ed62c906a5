WITH compared AS (
    SELECT p.pool_id, point.tvlusd, point.apy, unnest([7, 30, 90]) AS horizon,
        unnest([tvllag7d, tvllag30d, tvllag90d]) AS earlier_tvl,
        unnest([apylag7d, apylag30d, apylag90d]) AS earlier_apy
    FROM dds_pools AS p
    JOIN {{history_lags}} AS point ON point.snapshot_id = p.id AND point.date_ = p.date_
    WHERE p.date_ = (SELECT max(date_) FROM dds_pools)
), changes AS (
    SELECT pool_id, horizon, (apy - earlier_apy)::DECIMAL(9, 5) AS apy_change,
        if(earlier_tvl > 0, (tvlusd::HUGEINT - earlier_tvl) / earlier_tvl, NULL) AS tvl_growth
    FROM compared
    WHERE earlier_apy IS NOT NULL
)
SELECT *, if(
    tvl_growth IS NULL, NULL, rank() OVER (PARTITION BY horizon ORDER BY tvl_growth DESC NULLS LAST)
) AS growth_rank
FROM changes
