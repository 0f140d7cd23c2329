-- The second outside score as a prediction, with its mean in the gaps.
SELECT coalesce(score, avg(score) OVER (), 0.5) AS target, sk_id_curr
FROM (SELECT sk_id_curr, if(isnan(ext_source_2), NULL, ext_source_2) AS score FROM application_test)
