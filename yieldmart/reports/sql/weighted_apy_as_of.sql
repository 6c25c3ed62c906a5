WITH known AS (
    SELECT p.id, rated_on, rew_token_coef
    FROM dds_pools AS p JOIN {{pool_token_ratings}} AS r USING (pool_id)
    WHERE rated_on <= p.date_
    QUALIFY row_number() OVER (
        PARTITION BY p.id, rew_token_addr ORDER BY rated_on DESC, snapshot_date DESC, rating_id DESC
    ) = 1
)
SELECT pool_id, date_, count(rated_on) AS rated_tokens, min(rated_on) AS oldest_rating,
    coalesce(avg(rew_token_coef), 0) AS apyreward_coef,
    apybase + apyreward * apyreward_coef AS apy_weighted
FROM dds_pools LEFT JOIN known USING (id)
GROUP BY pool_id, date_, apybase, apyreward
