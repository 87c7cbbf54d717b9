SELECT DISTINCT record_id, delivery, consumer_key AS indiv_dtl_key,
    date_trunc('millisecond', landed_at) AS cret_ts, 'VENDOR' AS chnl_cd, 'VENDOR' AS chnl_src_cd,
    address_key AS addr_lnk_key, address_key AS hshld_lnk_key, 'Y' AS curr_rcd_ind, person.*
FROM landed JOIN individuals USING (record_id)
