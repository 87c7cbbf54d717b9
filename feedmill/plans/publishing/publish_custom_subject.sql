SELECT consumer_key AS affluence_dtl_key, audit.*,
    COLUMNS('_amt$')::INTEGER,
    COLUMNS(lambda name: name LIKE '%_pct' AND name <> 'hshld_sal_incm_pct')::DECIMAL(3, 2),
    hshld_sal_incm_pct::DECIMAL(5, 2) AS hshld_sal_incm_pct,
    COLUMNS('_ind$')::TINYINT,
    COLUMNS('_cnt$')::INTEGER
FROM headers JOIN (
    PIVOT cells ON output_name IN (
        'poptn_incm_hisp_orig_amt', 'totl_poptn_per_capita_incm_amt',
        'hshld_int_rntl_dvdnd_incm_pct', 'hshld_othr_incm_pct', 'hshld_pub_asstnc_incm_pct',
        'hshld_retrmt_incm_pct', 'hshld_own_emplmnt_incm_pct', 'hshld_ss_incm_pct',
        'hshld_suplmtl_secrty_incm_pct', 'hshld_sal_incm_pct',
        'hshld_int_persnl_invest_ind', 'hshld_int_real_land_invest_ind', 'hshld_int_financ_invest_ind',
        'hshld_int_domstc_trvl_ind', 'hshld_int_entmt_veh_ind', 'hshld_int_trvl_vacatn_ind',
        'hshld_int_trvl_fam_vacatn_ind', 'hshld_int_vacatn_trvl_rcrton_veh_ind',
        'hshld_int_vacatn_trvl_csno_ind', 'hshld_int_vacatn_csno_enjy_ind',
        'hshld_int_vacatn_trvl_tm_share_have_taken_ind', 'hshld_int_vacatn_tm_share_would_enjoy_ind',
        'totl_mthd_of_paymt_amex_card_cnt', 'totl_mthd_of_paymt_vstr_card_cnt'
    ) USING max(value) GROUP BY record_id
) USING (record_id)
WHERE feed = 'consumer_feed'
