SELECT min(id) AS first_id, * EXCLUDE (id), count(*) AS copies FROM stg_reward_tokens GROUP BY ALL
