SELECT consumer_key AS hshld_purchs_dtl_key, audit.*,
    declared['prodt_purchs_via_mail_ind'] AS prodt_purchs_via_mail_ind,
    declared['dntn_via_mail_ind'] AS dntn_via_mail_ind,
    declared['collatrl_respdr_via_mail_ind'] AS collatrl_respdr_via_mail_ind,
    numeric_values
FROM published WHERE feed = 'consumer_feed' AND subject = 'hshld_purchs_dtl'
