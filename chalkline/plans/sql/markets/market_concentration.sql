WITH shares AS (
    SELECT market_id, side, participant_id,
        sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY market_id, side) AS share,
        row_number() OVER (
            PARTITION BY market_id, side ORDER BY sum(quantity::DECIMAL(38, 9)) DESC, participant_id
        ) AS place
    FROM valid_points
    GROUP BY market_id, side, participant_id
    HAVING sum(quantity) > 0
)
SELECT market_id, side, count(*) AS n_participants,
    arg_min(participant_id, place) AS top_participant_id, max(share) AS top_share,
    sum(share) FILTER (place <= 4) AS top4_share, sum(share * share) AS sum_squared_shares
FROM shares
GROUP BY ALL
