-- The history points of the pools that were kept on their fetch day.
SELECT *
FROM {{data_elements}} AS points
SEMI JOIN (FROM {{filtered_entries}} WHERE verdict = 'kept') AS kept USING (fetch_day, pool_id)
WHERE feed = 'history'
