WITH firsts AS (
    SELECT fetch_day, platform, address,
        min(response_id) FILTER (outcome = 'ok') AS document,
        min(response_id) FILTER (outcome = 'skipped') AS denial,
        min(response_id) FILTER (outcome = 'throttled') AS delay
    FROM {{judged_responses}}
    WHERE feed = 'token'
    GROUP BY ALL
)
SELECT fetch_day, chain, address, platform, pools, CASE
    WHEN document IS NOT NULL THEN 'ok'
    WHEN denial IS NOT NULL THEN 'unknown'
    WHEN delay IS NOT NULL THEN 'throttled'
    ELSE 'unanswered'
END AS outcome, coalesce(document, denial, delay) AS response_id
FROM {{token_requests}} AS wanted LEFT JOIN firsts USING (fetch_day, platform, address)
