-- The feature values of the last Monday.
-- uses: feature_cells, observation_calendar
SELECT * FROM feature_cells WHERE t0 = (SELECT max(t0) FROM observation_calendar)
