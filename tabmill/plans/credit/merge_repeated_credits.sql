-- The summed reports of each applicant and credit.
SELECT sk_id_curr, sk_id_bureau, count(*) AS source_rows,
    coalesce(sum(COLUMNS('^days_|^credit_day|^cnt_')), 0)::BIGINT,
    coalesce(sum(if(isnan(COLUMNS('^amt_')), NULL, COLUMNS('^amt_'))), 0)
FROM bureau WHERE sk_id_curr IS NOT NULL AND sk_id_bureau IS NOT NULL
GROUP BY sk_id_curr, sk_id_bureau
