-- Each house's numbers and texts as two lists.
WITH sales AS (
    SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM houses
)
SELECT id,
    [UNPACK(COLUMNS(* EXCLUDE (
        id, neighborhood, heating_qc, exter_qual, alley, remarks, sold_on
    ))::DOUBLE)] AS numeric_values,
    [neighborhood, heating_qc, exter_qual, alley, remarks] AS text_values
FROM sales
