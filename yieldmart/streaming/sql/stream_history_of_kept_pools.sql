SELECT response_id, pool_id, fetch_day, coalesce(json_array_length(doc, '$.data'), 0)::INT AS points
FROM {{judged_responses}} AS series
SEMI JOIN (FROM {{filtered_entries}} WHERE verdict = 'kept') AS kept USING (fetch_day, pool_id)
WHERE feed = 'history' AND outcome = 'ok'
