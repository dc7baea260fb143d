-- Each account's contributions as labelled business reasons.
-- uses: origin_contributions, worded_origins
SELECT account_id, origin, label, contribution, actionable FROM origin_contributions JOIN worded_origins USING (origin)
