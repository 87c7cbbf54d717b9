SELECT consumer_key AS indiv_dtl_key, audit.*, person.*
FROM headers JOIN individuals USING (record_id) WHERE feed = 'consumer_feed'
