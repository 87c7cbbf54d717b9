SELECT address_key AS hshld_lnk_key, consumer_key, person.frst_nm, person.last_nm,
    person.addr_ln_1, person.addr_ln_2, person.city_nm, person.st_cd, postal_code AS postl_cd,
    count(*) OVER (PARTITION BY address_key) AS qualifying_members
FROM people
WHERE mail_buyer = 'Y' AND income >= 30000 AND address_key IS NOT NULL AND person.addr_ln_1 IS NOT NULL
    AND consumer_key IN (SELECT consumer_key FROM set_flags WHERE attribute_group = 'travel')
QUALIFY row_number() OVER (
    PARTITION BY address_key ORDER BY person.infer_rank_in_hshld NULLS LAST, consumer_key) = 1
