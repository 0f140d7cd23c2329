-- Each category's place in sorted order, minus the median place over the rows.
WITH placed AS (
    SELECT sk_id_curr, if(
        COLUMNS('_type$|_status$|own_car$') IS NULL, NULL,
        dense_rank() OVER (ORDER BY COLUMNS('_type$|_status$|own_car$'))
    )
    FROM application_train
)
SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr)) - median(COLUMNS(* EXCLUDE (sk_id_curr))) OVER ()
FROM placed
