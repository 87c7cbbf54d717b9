SELECT consumer_key, (row_number() OVER timeline)::INTEGER AS version_no, delivery AS valid_from,
    lead(delivery) OVER timeline AS valid_to, if(valid_to IS NULL, 'Y', 'N') AS curr_rcd_ind,
    address_key AS addr_lnk_key, person.*
FROM (
    FROM sightings JOIN individuals USING (record_id)
    QUALIFY (address_key, person) IS DISTINCT FROM
        lag((address_key, person)) OVER (PARTITION BY consumer_key ORDER BY delivery)
)
WINDOW timeline AS (PARTITION BY consumer_key ORDER BY delivery)
