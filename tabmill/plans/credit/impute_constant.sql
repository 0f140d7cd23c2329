-- The credit reports with -1 in every gap.
WITH credits AS (
    SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM bureau
)
SELECT coalesce(COLUMNS(*), '-1') FROM credits
