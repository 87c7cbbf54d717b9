SELECT consumer_link AS indiv_dtl_key, TIMESTAMPTZ '2024-06-01 00:00:00.123456+00' AS cret_ts,
    'VENDOR' AS chnl_cd, 'VENDOR' AS chnl_src_cd,
    address_link AS addr_lnk_key, address_link AS hshld_lnk_key, 'Y' AS curr_rcd_ind, person.*
FROM current_rows JOIN all_individuals USING (record_id)
WHERE feed = 'consumer_feed' AND variant = 'verbatim'
