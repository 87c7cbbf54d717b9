WITH RECURSIVE levels AS (
    SELECT record_id, 0 AS coarsening, person.st_cd, postal_code AS postal_area,
        if(person.brth_yr_indiv_num BETWEEN 1900 AND 2024, person.brth_yr_indiv_num, NULL)::INTEGER
            AS birth_from,
        person.gendr_cd,
        count(*) OVER (PARTITION BY person.st_cd, postal_code, birth_from, person.gendr_cd) AS group_size
    FROM people
    UNION ALL
    SELECT *, count(*) OVER (PARTITION BY st_cd, postal_area, birth_from, gendr_cd)
    FROM (
        SELECT record_id, coarsening + 1, if(coarsening < 3, st_cd, NULL) AS st_cd,
            CASE coarsening WHEN 0 THEN postal_area WHEN 1 THEN postal_area[:3] END AS postal_area,
            birth_from // 10 * 10 AS birth_from, gendr_cd
        FROM levels WHERE group_size < 10 AND coarsening < 4
    )
)
SELECT coarsening, st_cd, postal_area, birth_from, gendr_cd, group_size, numeric_values
FROM levels JOIN subjects USING (record_id)
WHERE group_size >= 10 AND subject = 'hshld_int_dtl'
