SELECT symbol, date_, count(*) AS pools, sum(s.tvlusd)::DECIMAL(38, 0) AS tvlusd,
    sum(apy::DOUBLE * s.tvlusd) / nullif(sum(s.tvlusd), 0) AS mean_apy,
    median(apy::DOUBLE) AS median_apy
FROM {{series_with_symbol}} AS s
GROUP BY ALL
