WITH RECURSIVE records AS (
    SELECT DISTINCT consumer_key, address_key, lower(person.frst_nm) AS given, lower(person.last_nm) AS surname,
        person.brth_yr_indiv_num AS yr, person.brth_mth_indiv_num AS mth, person.brth_day_indiv_num AS dy
    FROM landed JOIN individuals USING (record_id) WHERE consumer_key IS NOT NULL
),
matches AS (
    SELECT DISTINCT a.consumer_key AS member, b.consumer_key AS neighbour
    FROM records AS a JOIN records AS b USING (given, yr, mth, dy)
    WHERE a.surname = b.surname OR a.address_key = b.address_key
),
reached AS (
    SELECT consumer_key, consumer_key AS member FROM records
    UNION
    SELECT consumer_key, neighbour FROM reached JOIN matches USING (member)
)
SELECT consumer_key, min(member) AS person_key, count(*) AS cluster_size FROM reached GROUP BY ALL
