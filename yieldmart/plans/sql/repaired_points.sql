-- The staged history points by day, with no yield part marked missing.
WITH stg_pools AS (FROM stg_pool_history)
SELECT * FROM {{repaired_pools}}
