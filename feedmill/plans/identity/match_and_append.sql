WITH at_same_address AS (
    SELECT customer.record_id, consumer_key, CASE
        WHEN (lower(customer.person.last_nm) = lower(people.person.last_nm)) IS NOT TRUE THEN 3
        WHEN (lower(customer.person.frst_nm) = lower(people.person.frst_nm)) IS NOT TRUE THEN 2
        ELSE 1 END AS level
    FROM all_individuals AS customer JOIN people
        ON lower(customer.person.addr_ln_1) = lower(people.person.addr_ln_1)
        AND lower(customer.person.city_nm) = lower(people.person.city_nm)
        AND lower(customer.person.st_cd) = lower(people.person.st_cd)
    WHERE feed = 'typed_feed' AND variant = 'declared'
),
best AS (
    SELECT record_id, level, count(*) AS candidates, min(consumer_key) AS consumer_key
    FROM at_same_address GROUP BY record_id, level
    QUALIFY level = min(level) OVER (PARTITION BY record_id)
),
appended AS (
    SELECT consumer_key, income, numeric_values
    FROM people JOIN subjects USING (record_id) WHERE subject = 'hshld_int_dtl'
)
SELECT record_id, coalesce(['individual', 'household', 'address'][level], 'none') AS match_level,
    coalesce(candidates, 0) AS candidates, consumer_key, income AS totl_poptn_per_capita_incm_amt,
    if(level < 3, numeric_values, NULL) AS numeric_values
FROM (SELECT DISTINCT record_id FROM typed_feed)
LEFT JOIN best USING (record_id) LEFT JOIN appended USING (consumer_key)
