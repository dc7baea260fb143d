-- Each feature's Shapley value per tree and set of decisions, by listing every coalition.
-- uses: leaf_games
WITH coalitions AS (
    SELECT *, unnest(range(1 << len(players))) AS coalition
    FROM (
        SELECT players, unnest(generate_series(1, len(players))) AS player
        FROM (SELECT DISTINCT players FROM leaf_games)
    )
), unit_values AS (
    SELECT
        players,
        players[player].feature AS feature,
        sum(
            gamma(bit_count(coalition) + 1) * gamma(len(players) - bit_count(coalition)) / gamma(len(players) + 1)
            * list_product([
                CASE
                    WHEN place = player THEN other.followed::INT - other.share
                    WHEN (coalition >> (place - 1)) & 1 = 1 THEN other.followed::INT
                    ELSE other.share
                END
                FOR other, place IN players
            ])
        ) AS unit_value
    FROM coalitions
    WHERE (coalition >> (player - 1)) & 1 = 0
    GROUP BY ALL
)
SELECT model_version, tree_id, decisions, feature, sum((leaf_value * unit_value)::DECIMAL(18, 16)) AS shapley_value
FROM leaf_games
JOIN unit_values USING (players)
GROUP BY ALL
