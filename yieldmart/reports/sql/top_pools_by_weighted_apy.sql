SELECT chain, symbol,
    (row_number() OVER (PARTITION BY chain, symbol ORDER BY apy_weighted DESC, pool_id))::INT
        AS place,
    pool_id, tvlusd, apy, apy_weighted,
    (row_number() OVER (PARTITION BY chain, symbol ORDER BY apy DESC, pool_id))::INT
        AS advertised_place
FROM {{weighted_snapshots}}
WHERE date_ = (SELECT max(date_) FROM dds_pools) AND (chain || symbol) IS NOT NULL
QUALIFY place <= 10
