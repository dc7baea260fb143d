-- Every delivered billing row.
SELECT * FROM billing_history
UNION ALL BY NAME
SELECT * FROM billing_recent
