WITH examples AS {{rating_examples}}, prototypes AS (
    SELECT feature, label AS candidate, median(value) AS prototype
    FROM examples
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT rew_token_id, feature, split, label,
    coalesce(first(candidate ORDER BY abs(value - prototype), candidate), 3)::SMALLINT AS predicted
FROM examples LEFT JOIN prototypes USING (feature)
GROUP BY ALL
