SELECT fetch_day, pool_id, max(points.ts)::DATE AS last_point, CASE
    WHEN last_point IS NULL THEN 'missing'
    WHEN count(*) FILTER (points.ts::DATE = fetch_day) > 0 THEN 'current'
    ELSE 'stale'
END AS status
FROM {{filtered_entries}} AS entries
LEFT JOIN {{offered_points}} AS points USING (fetch_day, pool_id)
WHERE verdict = 'kept' AND pool_id IS NOT NULL
GROUP BY fetch_day, pool_id
