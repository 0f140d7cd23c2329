-- Half-filled applications with gaps filled by their own class's means and modes.
WITH applications AS (
    SELECT if(typeof(COLUMNS(*)) <> 'VARCHAR' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM application_train
), usable AS (
    SELECT *, target AS class FROM applications
    WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)])
        >= (SELECT count(*) // 2 FROM (DESCRIBE application_train))
), frequencies AS (
    SELECT class, column_name, value, count(*) AS frequency
    FROM usable UNPIVOT (value FOR column_name IN (COLUMNS('_type$|_status$|own_car$|_note$')))
    GROUP BY ALL
), typical AS (
    SELECT class, map_from_entries(list((column_name, mode))) AS modes
    FROM (
        SELECT class, column_name, first(value ORDER BY frequency DESC, value) AS mode
        FROM frequencies GROUP BY ALL
    ) GROUP BY ALL
)
SELECT sk_id_curr, target,
    coalesce(contract_type, modes['contract_type']) AS contract_type,
    coalesce(flag_own_car, modes['flag_own_car']) AS flag_own_car,
    coalesce(income_type, modes['income_type']) AS income_type,
    coalesce(education_type, modes['education_type']) AS education_type,
    coalesce(family_status, modes['family_status']) AS family_status,
    coalesce(housing_type, modes['housing_type']) AS housing_type,
    coalesce(occupation_type, modes['occupation_type']) AS occupation_type,
    coalesce(organization_type, modes['organization_type']) AS organization_type,
    coalesce(
        COLUMNS('^(cnt|amt|days|own|region|flag_m|flag_e|ext|living|legacy)')::DOUBLE,
        avg(COLUMNS('^(cnt|amt|days|own|region|flag_m|flag_e|ext|living|legacy)'))
            OVER (PARTITION BY class)
    ),
    coalesce(case_note, modes['case_note']) AS case_note
FROM usable LEFT JOIN typical USING (class)
