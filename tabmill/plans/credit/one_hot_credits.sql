-- The indicators of each credit report's three categories.
WITH vocabulary AS (
    SELECT list_sort(list_distinct(list('BUREAU_CREDIT_ACTIVE_' || credit_active)))
        || list_sort(list_distinct(list('BUREAU_CREDIT_CURRENCY_' || credit_currency)))
        || list_sort(list_distinct(list('BUREAU_CREDIT_TYPE_' || credit_type))) AS names
    FROM bureau
), reports AS (
    SELECT sk_id_curr, sk_id_bureau, (FROM vocabulary) AS names, list_filter([
        'BUREAU_CREDIT_ACTIVE_' || credit_active,
        'BUREAU_CREDIT_CURRENCY_' || credit_currency,
        'BUREAU_CREDIT_TYPE_' || credit_type
    ], lambda name: name IS NOT NULL) AS set_names
    FROM bureau
)
SELECT sk_id_curr, sk_id_bureau,
    list_transform(names, lambda name: list_contains(set_names, name)::INT) AS indicators, set_names
FROM reports
