-- The events inside a known account's contract.
-- uses: screened_events
SELECT * EXCLUDE (outcome) FROM screened_events WHERE outcome = 'kept'
