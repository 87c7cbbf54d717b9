WITH variants AS (
    SELECT consumer_key, address_key, content, min(record_id) AS record_id
    FROM current_rows JOIN (
        SELECT record_id, list(value ORDER BY output_name) AS content FROM cells GROUP BY record_id
    ) USING (record_id)
    WHERE consumer_key IS NOT NULL GROUP BY ALL
),
texts AS (
    PIVOT cells ON output_name IN (
        'poptn_dnsty_cd', 'poptn_dnsty_prcsn_lvl_cd', 'geo_plc_nm',
        'prodt_purchs_via_mail_ind', 'dntn_via_mail_ind', 'collatrl_respdr_via_mail_ind',
        'chldrn_100_pct_age_rng_pres_prcsn_lvl_cd', 'adult_100_pct_age_rng_pres_prcsn_lvl_cd',
        'chldrn_age_1_yr_incrmt_lt_age_01_ind', 'chldrn_age_1_yr_incrmt_age_18_ind',
        'age_rank_frth_persn_in_hh_2_yr_incrmt_cd', 'age_rank_fifth_persn_in_hh_2_yr_incrmt_cd',
        'age_deflt_frst_persn_in_hshld_prcsn_cd',
        'frst_nm', 'mid_init_nm', 'last_nm', 'addr_ln_1', 'addr_ln_2', 'st_nm', 'st_dirctn_cd',
        'addr_comprs_txt', 'city_nm', 'st_cd', 'pfx_txt', 'gendr_cd', 'occup_persn_cd',
        'occup_dtl_persn_cd', 'pltcl_party_persn_cd', 'race_persn_cd', 'bus_ownr_persn_cd'
    ) USING max(value) GROUP BY record_id
),
numbers AS (
    PIVOT subjects ON subject IN (
        'poptn_dtl', 'hshld_purchs_dtl', 'hshld_int_dtl', 'hshld_pct_dtl', 'age_dtl', 'indiv_dtl'
    ) USING max(numeric_values) AS "values" GROUP BY record_id
)
SELECT consumer_key, address_key AS addr_lnk_key, texts.* EXCLUDE record_id, numbers.* EXCLUDE record_id
FROM variants JOIN texts USING (record_id) JOIN numbers USING (record_id)
QUALIFY count(*) OVER (PARTITION BY consumer_key) = 1
