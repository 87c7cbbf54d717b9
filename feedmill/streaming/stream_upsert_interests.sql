SELECT consumer_key, delivery, record_id, address_key AS hshld_lnk_key, numeric_values
FROM sightings JOIN subjects USING (record_id) WHERE subject = 'hshld_int_dtl'
QUALIFY delivery = max(delivery) OVER (PARTITION BY consumer_key)
