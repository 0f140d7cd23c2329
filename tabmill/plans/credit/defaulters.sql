-- The applicants who defaulted.
SELECT sk_id_curr FROM application_train WHERE target = 1
