-- Each response once, with its parsed body and its outcome.
WITH parsed AS (
    SELECT *, fetched_at::DATE AS fetch_day, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM feed_responses)
)
SELECT *, CASE
    WHEN feed = 'platforms' AND json_type(doc) = 'ARRAY' THEN 'ok'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
    WHEN feed IN ('pools', 'history') THEN if((doc ->> 'status') = 'success', 'ok', 'fatal')
    WHEN feed = 'token' AND json_exists(doc, '$.error') THEN 'skipped'
    WHEN feed IN ('token', 'platforms') AND (doc ->> 'status') IS NOT NULL THEN 'throttled'
    WHEN feed = 'token' THEN 'ok'
    ELSE 'unreadable'
END AS outcome
FROM parsed
