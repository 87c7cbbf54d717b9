SELECT consumer_key, min(delivery) OVER consumer AS first_delivery, delivery AS last_delivery,
    (count(*) OVER consumer)::INTEGER AS deliveries_seen, address_key AS addr_lnk_key, person.*
FROM sightings JOIN individuals USING (record_id)
WINDOW consumer AS (PARTITION BY consumer_key)
QUALIFY delivery = max(delivery) OVER consumer
