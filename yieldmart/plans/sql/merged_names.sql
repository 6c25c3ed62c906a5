-- The dimensions after the core load, without the ids that it is free to choose.
WITH stored (dimension, name, stored_id) AS (
    SELECT 'symbol', symbol, id FROM dds_stable_symbols
    UNION ALL SELECT 'chain', chain, id FROM dds_chains
    UNION ALL SELECT 'project', project_name, id FROM dds_projects
), staged (dimension, name) AS (
    SELECT 'symbol', symbol FROM stg_pools WHERE length(symbol) <= 4
    UNION SELECT 'chain', chain FROM stg_pools WHERE length(chain) <= 30
    UNION SELECT 'chain', chain FROM stg_reward_tokens WHERE length(chain) <= 30
    UNION SELECT 'project', project FROM stg_pools WHERE length(project) <= 40
)
SELECT * FROM stored FULL JOIN staged USING (dimension, name)
