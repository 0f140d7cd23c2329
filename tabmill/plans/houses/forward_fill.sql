-- The last known value of every numeric column, in id order.
WITH sales AS (
    SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM houses
)
SELECT last_value(
    COLUMNS(* EXCLUDE (neighborhood, heating_qc, exter_qual, alley, remarks, sold_on)) IGNORE NULLS
) OVER (ORDER BY id)
FROM sales
