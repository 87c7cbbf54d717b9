SELECT output_name, subject,
    count(*) FILTER (was IS NULL AND now IS NOT NULL) AS gained,
    count(*) FILTER (was IS NOT NULL AND now IS NULL) AS lost,
    count(*) FILTER (was <> now) AS altered,
    count(consumer_key) FILTER (was IS NOT DISTINCT FROM now) AS unchanged
FROM feed_dictionary LEFT JOIN (
    FROM (SELECT consumer_key, output_name, value AS was FROM previous_consumers JOIN cells USING (record_id))
    JOIN (SELECT consumer_key, output_name, value AS now FROM consumers JOIN cells USING (record_id))
    USING (consumer_key, output_name)
) USING (output_name)
GROUP BY ALL
