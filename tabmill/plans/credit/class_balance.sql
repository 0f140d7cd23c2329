-- The share of applicants who defaulted.
SELECT count(*) AS labelled_rows, count(*) FILTER (target = 1) AS positive_rows,
    100 * avg(target) AS positive_percent
FROM application_train
