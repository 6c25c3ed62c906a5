WITH kept AS (
    SELECT * FROM {{feature_labels}} QUALIFY id = max(id) OVER (PARTITION BY rew_token_id, date_)
), counted AS (
    SELECT later.feature, earlier.label AS from_rating, later.label AS to_rating, count(*) AS pairs
    FROM kept AS later ASOF JOIN kept AS earlier
        ON later.rew_token_id = earlier.rew_token_id AND later.feature = earlier.feature
        AND later.date_ > earlier.date_
    GROUP BY ALL
)
SELECT *, pairs / sum(pairs) OVER (PARTITION BY feature, from_rating) AS share FROM counted
