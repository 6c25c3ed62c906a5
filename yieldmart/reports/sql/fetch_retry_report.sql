WITH requests AS (
    SELECT fetch_day, platform, address, count(*) AS attempts,
        count(*) FILTER (outcome = 'throttled') AS throttled, min(fetched_at) AS asked_at,
        first({'outcome': outcome, 'time': fetched_at} ORDER BY fetched_at, response_id)
            FILTER (outcome IN ('ok', 'skipped')) AS answer
    FROM {{judged_responses}}
    WHERE feed = 'token'
    GROUP BY ALL
)
SELECT * EXCLUDE (asked_at, answer),
    CASE answer.outcome WHEN 'ok' THEN 'ok' WHEN 'skipped' THEN 'unknown' ELSE 'unanswered' END
        AS outcome,
    epoch_us(answer.time) - epoch_us(asked_at) AS waited_micros
FROM requests
