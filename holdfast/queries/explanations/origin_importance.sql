-- The ten origins that push risk up most on the last labelled Monday.
-- uses: origin_contributions
-- with last_period_cells as model_inputs
SELECT (row_number() OVER (ORDER BY importance DESC, origin))::INT AS importance_rank, *
FROM (SELECT origin, avg(greatest(contribution, 0)) AS importance FROM origin_contributions GROUP BY origin)
QUALIFY importance_rank <= 10
