SELECT subject, record_id, consumer_key, count(*) AS copies, bad_cells, bad_columns
FROM current_rows JOIN (
    SELECT subject, record_id, count(*)::INTEGER AS bad_cells,
        string_agg(output_name, ',' ORDER BY col_pos) AS bad_columns
    FROM cells WHERE is_filled AND corrected_value IS NULL GROUP BY ALL
) USING (record_id)
GROUP BY ALL
