WITH runs AS (
    SELECT date_, lag(date_) OVER (ORDER BY date_) AS previous FROM dds_pools GROUP BY date_
), moves AS (
    SELECT date_, p.tvlusd, CASE
        WHEN date_ = (SELECT min(date_) FROM dds_pools WHERE pool_id = p.pool_id) THEN 'new'
        WHEN EXISTS (FROM dds_pools WHERE pool_id = p.pool_id AND date_ = previous) THEN 'stayed'
        ELSE 'returned'
    END AS movement
    FROM dds_pools AS p JOIN runs USING (date_)
    UNION ALL
    SELECT runs.date_, p.tvlusd, 'left'
    FROM dds_pools AS p JOIN runs ON runs.previous = p.date_
    WHERE NOT EXISTS (FROM dds_pools WHERE pool_id = p.pool_id AND date_ = runs.date_)
)
SELECT date_, movement, count(*) AS pools, sum(moves.tvlusd)::DECIMAL(38, 0) AS tvlusd
FROM moves
GROUP BY ALL
