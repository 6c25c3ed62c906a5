WITH numbered AS (
    SELECT pool_id AS snapshot_id, date_, tvlusd, apy,
        row_number() OVER (PARTITION BY pool_id ORDER BY date_) AS place
    FROM dds_pool_history
)
SELECT point.* EXCLUDE (place), a.tvlusd AS tvllag7d, a.apy AS apylag7d,
    b.tvlusd AS tvllag30d, b.apy AS apylag30d, c.tvlusd AS tvllag90d, c.apy AS apylag90d
FROM numbered AS point
LEFT JOIN numbered AS a ON a.snapshot_id = point.snapshot_id AND a.place = point.place - 7
LEFT JOIN numbered AS b ON b.snapshot_id = point.snapshot_id AND b.place = point.place - 30
LEFT JOIN numbered AS c ON c.snapshot_id = point.snapshot_id AND c.place = point.place - 90
