-- Each applicant's summed credit history, one row per feature.
WITH credits AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM bureau
), amounts AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT row_no, COLUMNS('^days_|^credit_day|^cnt_|^amt_')::DOUBLE FROM credits
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), dense_amounts AS (
    FROM amounts
    QUALIFY count(value) OVER (PARTITION BY column_name) >= (SELECT count(*) * 4 // 5 FROM bureau)
), clean_credits AS (
    FROM credits ANTI JOIN (FROM dense_amounts WHERE value IS NULL) USING (row_no)
    WHERE sk_id_curr IS NOT NULL
), credit_facts AS (
    SELECT row_no, column_name AS feature, value FROM dense_amounts
    UNION ALL
    SELECT row_no, 'BUREAU_' || upper(source) || '_' || category, 1
    FROM credits UNPIVOT (category FOR source IN (credit_active, credit_currency, credit_type))
), balance_facts AS (
    SELECT sk_id_bureau, 'BUREAU_BAL_STATUS_' || status AS feature, count_if(
        months_balance IS NOT NULL
        OR (SELECT count(months_balance) < count(*) * 4 // 5 FROM bureau_balance)
    ) AS value
    FROM bureau_balance WHERE status IS NOT NULL GROUP BY ALL
), sums AS (
    SELECT sk_id_curr, feature, sum(value) AS value
    FROM (
        SELECT sk_id_curr, feature, value FROM clean_credits JOIN credit_facts USING (row_no)
        UNION ALL
        SELECT sk_id_curr, feature, value
        FROM (SELECT DISTINCT sk_id_curr, sk_id_bureau FROM clean_credits)
        JOIN balance_facts USING (sk_id_bureau)
    ) GROUP BY ALL
), history AS (
    SELECT dataset, sk_id_curr, feature,
        if(sk_id_curr IN (SELECT sk_id_curr FROM clean_credits), coalesce(value, 0), NULL) AS value
    FROM (
        SELECT dataset, sk_id_curr, unnest((
            SELECT list(feature)
            FROM (SELECT feature FROM credit_facts UNION SELECT feature FROM balance_facts)
        )) AS feature
        FROM (
            SELECT 'train' AS dataset, sk_id_curr FROM application_train
            UNION ALL SELECT 'test', sk_id_curr FROM application_test
        )
    ) LEFT JOIN sums USING (sk_id_curr, feature)
)
FROM history
