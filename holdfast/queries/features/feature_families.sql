-- The finance and general features of the last Monday.
-- uses: scoring_cells
SELECT account_id, feature, origin, family, value AS feature_value
FROM scoring_cells
WHERE family IN ('FINANCE', 'GENERAL')
