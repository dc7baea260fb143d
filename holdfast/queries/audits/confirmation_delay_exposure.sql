-- Per week, the accounts that have ended unconfirmed and the latest model's calls that they take.
-- uses: saved_model_scores, applied_models, contract_spans
SELECT
    t0,
    count(*) AS pairs,
    count(*) FILTER (ended_at <= t0) AS unconfirmed,
    unconfirmed / pairs AS unconfirmed_share,
    count(*) FILTER (ended_at <= t0 AND is_called) AS unconfirmed_calls
FROM saved_model_scores
SEMI JOIN applied_models USING (model_version)
JOIN contract_spans USING (account_id)
GROUP BY t0
