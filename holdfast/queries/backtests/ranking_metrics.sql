-- The measures of both revenue rankings over the whole grid.
-- uses: ranking_measures
-- with revenue_rankings as tested_rankings
SELECT * EXCLUDE (fold) FROM ranking_measures
