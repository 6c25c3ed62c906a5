WITH labelled AS (
    SELECT rew_token_id, feature, snapshot_date, label,
        if(feature = 'mcap', ln(abs(measure) + 1), abs(measure)) AS value
    FROM {{feature_measures}} AS measures
    LEFT JOIN (
        FROM {{feature_labels}} WHERE id IN (SELECT id FROM {{compact_ratings}})
    ) AS labels USING (rew_token_id, feature)
)
SELECT *, CASE
    WHEN label IS NULL THEN 'unrated'
    WHEN snapshot_date = (SELECT max(snapshot_date) FROM labelled WHERE label IS NOT NULL)
        THEN 'test'
    ELSE 'train'
END AS split
FROM labelled
