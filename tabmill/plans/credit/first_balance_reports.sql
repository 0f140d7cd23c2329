-- The first report received for each credit and month.
SELECT DISTINCT ON (sk_id_bureau, months_balance) *
FROM bureau_balance WHERE sk_id_bureau IS NOT NULL AND months_balance IS NOT NULL
ORDER BY received_at, status NULLS LAST
