SELECT fetch_day, verdict, count(*) AS entries, count(DISTINCT pool_id) AS pools
FROM {{filtered_entries}}
GROUP BY ALL
