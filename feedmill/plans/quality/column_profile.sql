SELECT output_name, subject, count(value) AS non_null, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_values,
    min(number) AS min_value, max(number) AS max_value, avg(number)::DOUBLE AS mean_value,
    (max(length(value)) FILTER (target_type = 'string'))::INTEGER AS max_length
FROM (
    SELECT *, if(target_type = 'string', NULL, TRY_CAST(value AS DECIMAL(12, 2))) AS number
    FROM current_rows JOIN cells USING (record_id)
)
GROUP BY ALL
