SELECT consumer_key,
    CASE WHEN known = 0 THEN 'missing' WHEN known < 3 THEN 'partial'
        WHEN birth_date IS NULL THEN 'invalid' ELSE 'valid' END AS status,
    birth_date, date_sub('year', birth_date, DATE '2024-06-01')::INTEGER AS age_years,
    age_code, abs(age_years - age_code) <= 2 AS code_agrees
FROM (
    SELECT consumer_key, TRY_CAST(value AS TINYINT) AS age_code,
        [person.brth_yr_indiv_num, person.brth_mth_indiv_num, person.brth_day_indiv_num] AS parts,
        list_count(parts) AS known, TRY_CAST(array_to_string(parts, '-') AS DATE) AS assembled,
        if(assembled BETWEEN '1900-01-01' AND '2024-06-01', assembled, NULL) AS birth_date
    FROM people JOIN cells USING (record_id) WHERE output_name = 'age_persn_in_2_yr_incrmt_cd'
)
