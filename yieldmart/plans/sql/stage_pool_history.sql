SELECT response_id, pos, pool_id, ts, tvlusd, apy, apybase, apyreward
FROM {{offered_points}}
WHERE numbers_fit AND ts IS NOT NULL AND length(pool_id) <= 36
