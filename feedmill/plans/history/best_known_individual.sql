WITH best AS (
    SELECT consumer_key, output_name, max(delivery) AS last_delivery,
        last(value ORDER BY delivery, record_id) AS in_last_row,
        last(value ORDER BY delivery, record_id) FILTER (value IS NOT NULL) AS known
    FROM landed JOIN cells USING (record_id)
    WHERE consumer_key IS NOT NULL AND attribute_group IN ('person_name', 'gender_birth', 'person_codes')
    GROUP BY ALL
)
SELECT consumer_key, last_delivery, recovered_attributes,
    m['frst_nm'] AS frst_nm, m['mid_init_nm'] AS mid_init_nm, m['last_nm'] AS last_nm,
    m['gendr_cd'] AS gendr_cd,
    m['brth_day_indiv_num']::SMALLINT AS brth_day_indiv_num,
    m['brth_mth_indiv_num']::SMALLINT AS brth_mth_indiv_num,
    m['brth_yr_indiv_num']::SMALLINT AS brth_yr_indiv_num,
    m['occup_persn_cd'] AS occup_persn_cd, m['occup_dtl_persn_cd'] AS occup_dtl_persn_cd,
    m['educn_persn_cd']::TINYINT AS educn_persn_cd,
    m['pltcl_party_persn_cd'] AS pltcl_party_persn_cd, m['race_persn_cd'] AS race_persn_cd,
    m['bus_ownr_persn_cd'] AS bus_ownr_persn_cd
FROM (
    SELECT consumer_key, last_delivery, map(list(output_name), list(known)) AS m,
        (count(*) FILTER (in_last_row IS NULL AND known IS NOT NULL))::INTEGER AS recovered_attributes
    FROM best GROUP BY ALL
)
