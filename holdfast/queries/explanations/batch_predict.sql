-- The latest business model's margin and score of each account on the last Monday.
-- uses: model_margins
SELECT * FROM model_margins
