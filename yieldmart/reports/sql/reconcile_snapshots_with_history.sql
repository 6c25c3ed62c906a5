SELECT p.pool_id, p.date_, (p.tvlusd::HUGEINT - h.tvlusd)::DECIMAL(20, 0) AS tvl_diff,
    (p.apy - h.apy)::DECIMAL(9, 5) AS apy_diff,
    CASE WHEN h.id IS NULL THEN 'no_point' WHEN tvl_diff = 0 AND apy_diff = 0 THEN 'equal'
        ELSE 'different' END AS status
FROM dds_pools AS p LEFT JOIN dds_pool_history AS h ON h.pool_id = p.id AND h.date_ = p.date_
