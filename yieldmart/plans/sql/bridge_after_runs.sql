-- The pool-token bridge after the daily runs of all fetch days.
WITH stg_pools AS (FROM {{staged_entries}}) SELECT * FROM {{load_pool_token_bridge}}
