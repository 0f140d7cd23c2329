-- Each applicant's totals over all raw credit reports.
WITH totals AS (
    SELECT sk_id_curr, count(*) AS credit_rows,
        coalesce(sum(COLUMNS('^days_|^credit_day|^cnt_')), 0)::BIGINT,
        coalesce(sum(if(isnan(COLUMNS('^amt_')), NULL, COLUMNS('^amt_'))), 0)
    FROM bureau GROUP BY sk_id_curr
)
SELECT sk_id_curr, target, totals.* EXCLUDE (sk_id_curr)
FROM application_train LEFT JOIN totals USING (sk_id_curr)
