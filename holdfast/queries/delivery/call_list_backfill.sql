-- The call lists of a quarter of past Mondays, without their batch ids.
-- uses: call_list
-- with backfill_calendar as observation_calendar
-- with feature_cells as model_inputs
SELECT * FROM call_list
