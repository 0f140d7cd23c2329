-- Each credit's monthly reports in every status, zeros included.
WITH usable AS (
    FROM bureau_balance WHERE sk_id_bureau IS NOT NULL AND months_balance IS NOT NULL
), wanted AS (
    SELECT sk_id_bureau, unnest((SELECT list_distinct(list(status)) FROM bureau_balance)) AS status
    FROM (SELECT DISTINCT sk_id_bureau FROM usable)
)
SELECT sk_id_bureau, status, count(months_balance) AS reports
FROM wanted LEFT JOIN usable USING (sk_id_bureau, status)
GROUP BY ALL
