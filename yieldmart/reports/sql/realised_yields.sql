WITH series AS (
    FROM {{daily_series}}
), calendar AS (
    SELECT pool_id, unnest(generate_series(min(date_), max(date_), INTERVAL 1 DAY))::DATE AS today
    FROM series GROUP BY pool_id
), months AS (
    SELECT calendar.pool_id, date_trunc('month', today)::DATE AS month_start,
        count(*)::INT AS days, count_if(date_ < today)::INT AS filled_days,
        arg_min(apy, today) AS advertised_apy,
        product(pow(greatest(0, 1 + apy::DOUBLE / 100), 1 / 365)) AS growth,
        product(pow(greatest(0, 1 + apybase::DOUBLE / 100), 1 / 365)) AS base_growth
    FROM calendar ASOF JOIN series ON series.pool_id = calendar.pool_id AND date_ <= today
    GROUP BY ALL
)
SELECT *, pow(growth, 365 / days) AS yearly_growth,
    product(growth) OVER (PARTITION BY pool_id ORDER BY month_start) AS total_growth
FROM months
