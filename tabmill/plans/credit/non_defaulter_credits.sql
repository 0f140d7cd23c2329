-- The credit reports that belong to no known defaulter.
WITH credits AS (
    SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM bureau
)
FROM credits ANTI JOIN (FROM application_train WHERE target = 1) USING (sk_id_curr)
