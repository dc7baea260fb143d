-- Each scorer against each other one, fold by fold and week by week.
-- uses: ranking_measures, precision_per_period
WITH by_fold AS (
    SELECT
        scorer, baseline, avg(gain) AS mean_gain, stddev_samp(gain) AS gain_std,
        count(*) FILTER (gain > 1e-12) AS folds_won
    FROM (
        SELECT ours.scorer, theirs.scorer AS baseline, ours.precision_at_k - theirs.precision_at_k AS gain
        FROM ranking_measures AS ours
        JOIN ranking_measures AS theirs ON theirs.fold = ours.fold AND theirs.scorer != ours.scorer
    )
    GROUP BY ALL
), by_week AS (
    SELECT
        ours.scorer,
        theirs.scorer AS baseline,
        count(*) AS weeks,
        count(*) FILTER (ours.week_precision > theirs.week_precision) AS weeks_won,
        min(ours.week_precision) AS worst_week,
        median(ours.week_precision) AS median_week,
        count(*) FILTER (ours.hits = 0) AS zero_weeks
    FROM precision_per_period AS ours
    JOIN precision_per_period AS theirs USING (period_start)
    GROUP BY ALL
)
SELECT * FROM by_fold JOIN by_week USING (scorer, baseline)
