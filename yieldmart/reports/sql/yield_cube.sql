SELECT date_, chain, project_name, symbol, count(*) AS pools,
    sum(s.tvlusd)::DECIMAL(38, 0) AS tvlusd,
    sum(apy::DOUBLE * s.tvlusd) / nullif(sum(s.tvlusd), 0) AS mean_apy,
    sum(apy_weighted * s.tvlusd) / nullif(sum(s.tvlusd), 0) AS mean_apy_weighted
FROM {{weighted_snapshots}} AS s
WHERE (chain || project_name || symbol) IS NOT NULL
GROUP BY date_, CUBE (chain, project_name, symbol)
