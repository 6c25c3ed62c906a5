WITH newest AS (
    SELECT * FROM {{pool_token_ratings}}
    QUALIFY row_number() OVER (
        PARTITION BY pool_id, rew_token_addr
        ORDER BY rated_on DESC, snapshot_date DESC, rating_id DESC
    ) = 1
), latest AS (
    SELECT * FROM dds_pools QUALIFY date_ = max(date_) OVER (PARTITION BY pool_id)
)
SELECT pool_id, date_, tvlusd, apy, count(rating_id) AS rated_tokens,
    coalesce(avg(rew_token_coef), 0) AS apyreward_coef,
    apybase + apyreward * apyreward_coef AS apy_weighted
FROM latest LEFT JOIN newest USING (pool_id)
GROUP BY pool_id, date_, tvlusd, apy, apybase, apyreward
