SELECT rew_token_id, * EXCLUDE (rew_token_id),
    count(*) OVER (PARTITION BY rew_token_id) - 1 AS removed
FROM dds_token_ratings
QUALIFY row_number() OVER (PARTITION BY rew_token_id ORDER BY date_ DESC, id DESC) = 1
