-- A full recount of reports per applicant and status, before and with the newest delivery.
SELECT sk_id_curr, status,
    count(*) FILTER (
        received_at < (SELECT date_trunc('month', max(received_at)) FROM bureau_balance)
    ) AS reports_before,
    count(*) AS reports,
    CASE reports_before WHEN 0 THEN 'inserted' WHEN reports THEN 'unchanged' ELSE 'updated' END
        AS action
FROM bureau_balance JOIN (SELECT DISTINCT sk_id_curr, sk_id_bureau FROM bureau) USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL AND months_balance IS NOT NULL AND status IS NOT NULL
GROUP BY sk_id_curr, status
