SELECT output_name, target_type, trimmed AS lost_value, count(*) AS row_count,
    (row_number() OVER (PARTITION BY output_name ORDER BY count(*) DESC, trimmed))::INTEGER AS loss_rank
FROM current_rows JOIN cells USING (record_id) WHERE is_filled AND value IS NULL
GROUP BY output_name, target_type, trimmed QUALIFY loss_rank <= 5
