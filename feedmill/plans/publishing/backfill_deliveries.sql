SELECT delivery, consumer_key AS hshld_pct_dtl_key, date_trunc('second', announced_at) AS cret_ts,
    'VENDOR' AS chnl_cd, 'VENDOR' AS chnl_src_cd,
    address_key AS addr_lnk_key, address_key AS hshld_lnk_key, 'Y' AS curr_rcd_ind, numeric_values
FROM landed JOIN announced USING (delivery) JOIN (
    SELECT record_id, string_agg(coalesce(corrected_value, ''), '|' ORDER BY col_pos) AS numeric_values
    FROM cells WHERE subject = 'hshld_pct_dtl' GROUP BY record_id
) USING (record_id)
