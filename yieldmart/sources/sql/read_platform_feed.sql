WITH entries AS (
    SELECT response_id, generate_subscripts(items, 1)::INT - 1 AS pos, fetch_day,
        unnest(items) AS item
    FROM (SELECT *, json_extract(doc, '$[*]') AS items FROM {{judged_responses}})
    WHERE feed = 'platforms' AND outcome = 'ok'
)
SELECT response_id, pos, fetch_day, item ->> 'name' AS chain, item ->> 'id' AS platform
FROM entries
