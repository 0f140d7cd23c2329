-- The credit reports of applicants who defaulted.
WITH credits AS (
    SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM bureau
)
FROM credits SEMI JOIN (FROM application_train WHERE target = 1) USING (sk_id_curr)
