-- The applications, with null for NaN and for the spellings of a missing value.
SELECT if(
    COLUMNS(*)::VARCHAR IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null'),
    NULL, COLUMNS(*)
)
FROM application_train
