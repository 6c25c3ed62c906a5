WITH days AS (
    SELECT *, if(peak > 0, (peak::HUGEINT - tvlusd) / peak, 0) AS drawdown
    FROM (
        SELECT pool_id, date_, tvlusd,
            max(tvlusd) OVER (PARTITION BY pool_id ORDER BY date_) AS peak
        FROM {{daily_series}}
    )
), troughs AS (
    SELECT pool_id, drawdown, if(drawdown > 0, peak, NULL) AS peak_tvl,
        if(drawdown > 0, date_, NULL) AS trough_date
    FROM days
    QUALIFY row_number() OVER (PARTITION BY pool_id ORDER BY drawdown DESC, date_) = 1
)
SELECT pool_id, drawdown AS max_drawdown,
    (SELECT min(date_) FROM days WHERE pool_id = t.pool_id AND tvlusd = peak_tvl) AS peak_date,
    peak_tvl, trough_date,
    (
        SELECT min(date_) FROM days
        WHERE pool_id = t.pool_id AND date_ > trough_date AND tvlusd >= peak_tvl
    ) AS recovered_on
FROM troughs AS t
