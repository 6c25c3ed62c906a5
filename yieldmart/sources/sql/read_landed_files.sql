WITH lines AS (
    SELECT feed, fetched_at::DATE AS fetch_day, count(*) AS line_count,
        count(DISTINCT response_id) AS responses, count(*) - count(body) AS null_bodies,
        coalesce(sum(length(body)), 0)::BIGINT AS body_chars, max(fetched_at) AS last_fetched_at
    FROM feed_responses
    GROUP BY ALL
), contents AS (
    SELECT feed, fetch_day, sum(CASE
        WHEN outcome != 'ok' THEN 0
        WHEN feed = 'token' THEN 1
        WHEN feed = 'platforms' THEN json_array_length(doc)
        ELSE coalesce(json_array_length(doc, '$.data'), 0)
    END)::BIGINT AS records
    FROM {{judged_responses}}
    GROUP BY ALL
)
SELECT * FROM lines JOIN contents USING (feed, fetch_day)
