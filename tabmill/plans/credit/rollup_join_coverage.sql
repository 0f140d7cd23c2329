-- What each join of the credit hierarchy matches and loses.
WITH applicants AS (
    SELECT sk_id_curr FROM application_train UNION ALL SELECT sk_id_curr FROM application_test
), links (link, key, matched) AS (
    SELECT 'balance_to_credit', sk_id_bureau, sk_id_bureau IN (SELECT sk_id_bureau FROM bureau)
    FROM bureau_balance
    UNION ALL
    SELECT 'credit_to_balance', sk_id_bureau,
        sk_id_bureau IN (SELECT sk_id_bureau FROM bureau_balance)
    FROM bureau
    UNION ALL
    SELECT 'credit_to_applicant', sk_id_curr, sk_id_curr IN (FROM applicants) FROM bureau
    UNION ALL
    SELECT 'applicant_to_credit', sk_id_curr, sk_id_curr IN (SELECT sk_id_curr FROM bureau)
    FROM applicants
)
SELECT link, count(*) AS source_rows, count(*) - count(key) AS null_key_rows,
    count(key) FILTER (matched) AS matched_rows,
    count(key) FILTER (matched IS NOT true) AS unmatched_rows, max(sharing) AS max_rows_per_key
FROM (SELECT *, count(key) OVER (PARTITION BY link, key) AS sharing FROM links)
GROUP BY link
