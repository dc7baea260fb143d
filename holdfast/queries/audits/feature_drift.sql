-- Each feature's training and scoring values compared at every value that the next one does not tie with.
-- uses: training_cells, scoring_cells
WITH sides AS (
    SELECT feature, value, 1 AS trained, 0 AS scored FROM training_cells WHERE value IS NOT NULL
    UNION ALL
    SELECT feature, value, 0, 1 FROM scoring_cells WHERE value IS NOT NULL
), counted AS (
    SELECT feature, value, sum(trained) AS trained, sum(scored) AS scored FROM sides GROUP BY feature, value
), steps AS (
    SELECT
        *,
        1e-9 * greatest(abs(value), 1) AS slack,
        lead(value) OVER rising AS next_value,
        sum(trained) OVER rising / nullif(sum(trained) OVER whole, 0) AS training_share,
        sum(scored) OVER rising / nullif(sum(scored) OVER whole, 0) AS scoring_share,
        min(value) FILTER (trained > 0) OVER whole AS lowest,
        max(value) FILTER (trained > 0) OVER whole AS highest
    FROM counted
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY value)
)
SELECT
    feature,
    sum(trained)::BIGINT AS training_n,
    sum(scored)::BIGINT AS scoring_n,
    sum(value * trained) / nullif(sum(trained), 0) AS training_mean,
    sum(value * scored) / nullif(sum(scored), 0) AS scoring_mean,
    max(abs(training_share - scoring_share)) FILTER (coalesce(next_value - value > slack, true)) AS distance,
    sum(scored * (value + slack < lowest OR value - slack > highest)::INT)::BIGINT AS out_of_range
FROM steps
GROUP BY feature
