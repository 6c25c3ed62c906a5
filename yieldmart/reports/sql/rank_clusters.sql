WITH profiles AS (
    SELECT date_ AS rated_on, feature, label, count(*) AS members, min(measure) AS low,
        max(measure) AS high, abs(avg(measure)) AS statistic
    FROM {{feature_labels}} AS labels
    JOIN {{feature_measures}} AS measures USING (rew_token_id, feature)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (
    PARTITION BY rated_on, feature ORDER BY if(feature = 'mcap', statistic, -statistic), label
))::SMALLINT AS rating
FROM profiles
