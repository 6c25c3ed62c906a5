SELECT feed, time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS responses,
    count(*) FILTER (outcome = 'ok') AS ok,
    count(*) FILTER (outcome = 'throttled') AS throttled,
    responses - ok - throttled AS failed
FROM {{judged_responses}}
GROUP BY feed, window_start
