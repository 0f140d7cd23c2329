-- The applications that have at least half of their fields.
WITH applications AS (
    SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM application_train
)
SELECT *, list_count([UNPACK(COLUMNS(*)::VARCHAR)])::INT AS present_count
FROM applications
WHERE present_count >= (SELECT count(*) // 2 FROM (DESCRIBE application_train))
