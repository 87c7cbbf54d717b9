SELECT consumer_key AS poptn_dtl_key, audit.*,
    declared['poptn_dnsty_cd'] AS poptn_dnsty_cd,
    declared['poptn_dnsty_prcsn_lvl_cd'] AS poptn_dnsty_prcsn_lvl_cd,
    declared['geo_plc_nm'] AS geo_plc_nm,
    numeric_values
FROM published WHERE feed = 'consumer_feed' AND subject = 'poptn_dtl'
