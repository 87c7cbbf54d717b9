SELECT output_name, value AS code_value, count(*) AS consumers,
    count(*) / (SELECT count(*) FROM consumers) AS consumer_share,
    (rank() OVER (PARTITION BY output_name ORDER BY count(*) DESC))::INTEGER AS frequency_rank
FROM consumers JOIN cells USING (record_id) WHERE suffix(output_name, '_cd')
GROUP BY output_name, value
