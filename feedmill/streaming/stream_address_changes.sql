SELECT *, (row_number() OVER (PARTITION BY consumer_key ORDER BY delivery))::INTEGER AS move_no
FROM (
    SELECT consumer_key, delivery, lag(delivery) OVER timeline AS previous_delivery,
        lag(address_key) OVER timeline AS old_address, address_key AS new_address
    FROM sightings WHERE address_key IS NOT NULL
    WINDOW timeline AS (PARTITION BY consumer_key ORDER BY delivery)
)
WHERE old_address <> new_address
