-- The credit reports without any missing value.
WITH credits AS (
    SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM bureau
)
FROM credits WHERE COLUMNS(*) IS NOT NULL
