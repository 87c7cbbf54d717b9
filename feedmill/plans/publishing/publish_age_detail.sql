SELECT consumer_key AS age_dtl_key, audit.*,
    declared['chldrn_100_pct_age_rng_pres_prcsn_lvl_cd'] AS chldrn_100_pct_age_rng_pres_prcsn_lvl_cd,
    declared['adult_100_pct_age_rng_pres_prcsn_lvl_cd'] AS adult_100_pct_age_rng_pres_prcsn_lvl_cd,
    declared['chldrn_age_1_yr_incrmt_lt_age_01_ind'] AS chldrn_age_1_yr_incrmt_lt_age_01_ind,
    declared['chldrn_age_1_yr_incrmt_age_18_ind'] AS chldrn_age_1_yr_incrmt_age_18_ind,
    declared['age_rank_frth_persn_in_hh_2_yr_incrmt_cd'] AS age_rank_frth_persn_in_hh_2_yr_incrmt_cd,
    declared['age_rank_fifth_persn_in_hh_2_yr_incrmt_cd'] AS age_rank_fifth_persn_in_hh_2_yr_incrmt_cd,
    declared['age_deflt_frst_persn_in_hshld_prcsn_cd'] AS age_deflt_frst_persn_in_hshld_prcsn_cd,
    numeric_values
FROM published WHERE feed = 'consumer_feed' AND subject = 'age_dtl'
