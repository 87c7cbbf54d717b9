WITH placed AS (
    SELECT consumer_key, postal_code AS postl_cd, person.st_cd, person.city_nm FROM people
    WHERE postal_code IS NOT NULL
)
SELECT * FROM placed JOIN (
    SELECT postl_cd, upper(st_cd) AS usual_state, upper(city_nm) AS usual_city,
        count(*) / sum(count(*)) OVER (PARTITION BY postl_cd) AS usual_share
    FROM placed WHERE st_cd IS NOT NULL AND city_nm IS NOT NULL
    GROUP BY postl_cd, usual_state, usual_city
) USING (postl_cd)
WHERE usual_share > 0.5
    AND (upper(st_cd) IS DISTINCT FROM usual_state OR upper(city_nm) IS DISTINCT FROM usual_city)
