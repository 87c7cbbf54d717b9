SELECT consumer_key AS hshld_pct_dtl_key, audit.*, numeric_values
FROM published WHERE feed = 'typed_feed' AND subject = 'hshld_pct_dtl'
