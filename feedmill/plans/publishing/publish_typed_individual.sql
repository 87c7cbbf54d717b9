SELECT consumer_key AS indiv_dtl_key, audit.*, person.*
FROM headers JOIN all_individuals USING (feed, record_id)
WHERE feed = 'typed_feed' AND variant = 'declared'
