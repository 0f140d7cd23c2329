-- Labelled and new applications in one table.
SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
FROM (
    SELECT 'train' AS dataset, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM application_test
)
