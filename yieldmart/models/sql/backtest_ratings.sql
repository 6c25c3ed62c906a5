WITH rated AS (
    SELECT r.*, contract_addr
    FROM dds_token_ratings AS r JOIN dds_reward_tokens AS t ON t.id = r.rew_token_id
    QUALIFY row_number() OVER (PARTITION BY contract_addr, r.date_ ORDER BY t.date_ DESC, r.id DESC)
        = 1
), cases AS (
    SELECT *, (
        SELECT price_change_24h::DOUBLE FROM dds_reward_tokens AS later
        WHERE later.contract_addr = rated.contract_addr AND later.date_ > rated.date_
        ORDER BY later.date_, later.id LIMIT 1
    ) AS outcome
    FROM rated
), labelled AS (
    SELECT outcome, abs(outcome) AS move,
        unnest(['24h', '7d', '30d', '60d', '200d', 'mcap', 'blend']) AS feature,
        unnest([
            stability_24h, stability_7d, stability_30d, stability_60d, stability_200d, mcap_rating,
            (stability_24h + 2 * stability_7d + 3 * stability_30d + 4 * stability_60d
                + 5 * stability_200d + 15 * mcap_rating + 15) // 30
        ])::SMALLINT AS rating
    FROM cases
), ranked AS (
    SELECT feature,
        rank() OVER (PARTITION BY feature ORDER BY rating)
            + (count(*) OVER (PARTITION BY feature, rating) - 1) / 2 AS rating_rank,
        rank() OVER (PARTITION BY feature ORDER BY move)
            + (count(*) OVER (PARTITION BY feature, move) - 1) / 2 AS move_rank
    FROM labelled WHERE move IS NOT NULL
), correlations AS (
    SELECT feature, corr(rating_rank, move_rank) AS rank_correlation
    FROM ranked GROUP BY feature
    HAVING min(rating_rank) < max(rating_rank) AND min(move_rank) < max(move_rank)
)
SELECT feature, rating, count(*) AS cases, count(move) AS followed, avg(move) AS mean_move,
    median(move) AS median_move, min(outcome) AS worst_change, rank_correlation
FROM labelled LEFT JOIN correlations USING (feature)
GROUP BY ALL
