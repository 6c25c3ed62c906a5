SELECT h.pool_id AS snapshot_id, h.date_,
    a.date_ AS asof7d, a.tvlusd AS tvllag7d, a.apy AS apylag7d,
    b.date_ AS asof30d, b.tvlusd AS tvllag30d, b.apy AS apylag30d,
    c.date_ AS asof90d, c.tvlusd AS tvllag90d, c.apy AS apylag90d
FROM dds_pool_history AS h
ASOF LEFT JOIN dds_pool_history AS a ON a.pool_id = h.pool_id AND h.date_ - 7 >= a.date_
ASOF LEFT JOIN dds_pool_history AS b ON b.pool_id = h.pool_id AND h.date_ - 30 >= b.date_
ASOF LEFT JOIN dds_pool_history AS c ON c.pool_id = h.pool_id AND h.date_ - 90 >= c.date_
