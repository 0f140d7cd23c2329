-- The batch figures that the stream must end at.
SELECT sk_id_bureau, status, count(*) AS reports, max(months_balance) AS latest_month
FROM bureau_balance
WHERE sk_id_bureau IS NOT NULL AND months_balance IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
