SELECT delivery, consumer_key, records, kept_record_id, address_conflict,
    (count(*) FILTER (is_disputed))::INTEGER AS conflicting_attributes
FROM (
    SELECT delivery, consumer_key, output_name, count(*) AS records, max(record_id) AS kept_record_id,
        count(DISTINCT [address_key]) > 1 AS address_conflict, count(DISTINCT [value]) > 1 AS is_disputed
    FROM (
        FROM (SELECT DISTINCT * FROM landed WHERE consumer_key IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY delivery, consumer_key) > 1
    ) JOIN cells USING (record_id)
    GROUP BY ALL
)
GROUP BY ALL
