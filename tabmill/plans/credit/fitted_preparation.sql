-- New applications filled and coded from the complete training rows.
WITH train_numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT sk_id_curr, COLUMNS(lambda c: NOT regexp_matches(
            c, '_type$|_status$|own_car$|_note$|^sk_id|^target$'
        ))::DOUBLE FROM application_train
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
), train_texts AS (
    FROM (SELECT sk_id_curr, COLUMNS('_type$|_status$|own_car$|_note$') FROM application_train)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
), train AS (
    SELECT sk_id_curr, column_name, value AS number, NULL AS text, false AS is_text
    FROM train_numbers
    UNION ALL SELECT sk_id_curr, column_name, NULL, value, true FROM train_texts
), test_numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT sk_id_curr, COLUMNS(lambda c: NOT regexp_matches(
            c, '_type$|_status$|own_car$|_note$|^sk_id|^target$'
        ))::DOUBLE FROM application_test
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
), test_texts AS (
    FROM (SELECT sk_id_curr, COLUMNS('_type$|_status$|own_car$|_note$') FROM application_test)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
), test AS (
    SELECT sk_id_curr, column_name, value AS number, NULL AS text, false AS is_text
    FROM test_numbers
    UNION ALL SELECT sk_id_curr, column_name, NULL, value, true FROM test_texts
), dense AS (
    FROM train WINDOW w AS (PARTITION BY column_name)
    QUALIFY count(number) OVER w + count(text) OVER w >= count(*) OVER w * 4 // 5
), complete AS (
    FROM dense
    QUALIFY bool_and(number IS NOT NULL OR text IS NOT NULL) OVER (PARTITION BY sk_id_curr)
), features AS (
    SELECT column_name FROM dense
    EXCEPT SELECT column_name FROM complete GROUP BY ALL HAVING count(DISTINCT (number, text)) = 1
), fills AS (
    SELECT column_name, avg(number) AS mean, first(text ORDER BY frequency DESC, text) AS mode
    FROM (SELECT *, count(text) OVER (PARTITION BY column_name, text) AS frequency FROM complete)
    GROUP BY ALL
), filled AS (
    SELECT sk_id_curr, column_name, is_text,
        coalesce(number, mean) AS number, coalesce(text, mode) AS text
    FROM test JOIN features USING (column_name) JOIN fills USING (column_name)
), coded AS (
    SELECT *,
        if(text IS NULL, number, place - median(place) OVER (PARTITION BY column_name)) AS value
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY column_name ORDER BY text) AS place FROM complete
    )
)
SELECT sk_id_curr, column_name AS feature, if(is_text, coalesce(code, 0), number) AS value
FROM filled
LEFT JOIN (SELECT DISTINCT column_name, text, value AS code FROM coded WHERE is_text)
USING (column_name, text)
