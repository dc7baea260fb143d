-- Each observation instant with its number of eligible accounts.
-- uses: observation_calendar, eligible_pairs
SELECT t0, is_labelled, count(account_id) AS accounts
FROM observation_calendar LEFT JOIN eligible_pairs USING (t0)
GROUP BY ALL
