-- The members that become accounts.
-- uses: screened_members
SELECT * EXCLUDE (outcome) FROM screened_members WHERE outcome = 'kept'
