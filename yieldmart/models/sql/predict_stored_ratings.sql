WITH examples AS {{rating_examples}}, medians AS (
    SELECT feature, label, median(value) AS high FROM examples WHERE split = 'train' GROUP BY ALL
), gaps AS (
    SELECT feature, high, min(label) AS high_label,
        lag(high) OVER in_order AS low, lag(min(label)) OVER in_order AS low_label
    FROM medians
    GROUP BY feature, high
    WINDOW in_order AS (PARTITION BY feature ORDER BY high)
), votes AS (
    SELECT feature, high_label, label = high_label AS is_high,
        floor((value - low) / (high - low) * 64) AS cell
    FROM examples JOIN gaps USING (feature)
    WHERE split = 'train' AND value >= low AND value < high AND label IN (low_label, high_label)
), trials AS (
    SELECT feature, high_label, step,
        count_if(is_high = (cell >= step)) - count_if(is_high = (cell >= 32)) AS gain,
        count_if((cell >= step) <> (cell >= 32)) AS moved
    FROM (SELECT *, unnest(range(1, 64)) AS step FROM votes)
    GROUP BY ALL
), best AS (
    FROM trials
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feature, high_label ORDER BY gain DESC, abs(step - 32), step DESC
    )
), borders AS (
    SELECT feature, high, high_label,
        low + (high - low) * if(gain > 2 * sqrt(moved), step, 32) / 64 AS border
    FROM gaps LEFT JOIN best USING (feature, high_label)
)
SELECT rew_token_id, feature, split, label,
    coalesce(arg_max(high_label, high) FILTER (border IS NULL OR value >= border), 3)::SMALLINT
        AS predicted
FROM examples LEFT JOIN borders USING (feature)
GROUP BY ALL
