-- Each origin's label as it is shown, and whether a caller can act on it.
SELECT origin, '[' || family || '] ' || label AS label, action, regexp_matches(action, '[^\s\pZ]') AS actionable
FROM factor_mapping
