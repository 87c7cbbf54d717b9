WITH records AS (SELECT DISTINCT * FROM landed),
top_addresses AS (
    SELECT delivery, address_key AS top_address, count(*) AS held
    FROM records WHERE address_key IS NOT NULL GROUP BY delivery, address_key
    QUALIFY row_number() OVER (PARTITION BY delivery ORDER BY held DESC, address_key) = 1
)
SELECT delivery, row_count, row_count - count(*) AS repeated_rows,
    count(*) - count(consumer_key) AS null_keys, distinct_keys,
    count(DISTINCT consumer_key) FILTER (key_records > 1) AS repeated_keys,
    count(*) - count(address_key) AS null_addresses,
    count(DISTINCT address_key) AS distinct_addresses,
    top_address, coalesce(held, 0) AS top_address_records
FROM (SELECT *, count(*) OVER (PARTITION BY delivery, consumer_key) AS key_records FROM records)
JOIN deliveries USING (delivery) LEFT JOIN top_addresses USING (delivery)
GROUP BY delivery, row_count, distinct_keys, top_address, held
