SELECT pool_id, date_, apy, (count(*) OVER span)::INT AS points, min(apy) OVER span AS min_apy,
    max(apy) OVER span AS max_apy, avg(apy) OVER span AS mean_apy,
    stddev_samp(apy) OVER span AS stddev_apy
FROM {{daily_series}}
WINDOW span AS (PARTITION BY pool_id ORDER BY date_ RANGE INTERVAL 29 DAYS PRECEDING)
