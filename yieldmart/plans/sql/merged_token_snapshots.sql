-- The token snapshots after the core load, without the ids that it is free to choose.
WITH staged AS (
    SELECT * EXCLUDE (id) RENAME (chain AS chain_name),
        (SELECT max(ts)::DATE FROM stg_pools) AS date_
    FROM stg_reward_tokens
    WHERE length(chain) <= 30
    QUALIFY row_number() OVER (PARTITION BY contract_addr ORDER BY id) = 1
), stored AS (
    SELECT t.* REPLACE (c.chain AS chain)
    FROM dds_reward_tokens AS t LEFT JOIN dds_chains AS c ON c.id = t.chain
)
SELECT * RENAME (chain AS chain_name), false AS is_new FROM stored
UNION ALL BY NAME
SELECT *, true AS is_new
FROM staged ANTI JOIN dds_reward_tokens USING (contract_addr, date_)
WHERE date_ IS NOT NULL
