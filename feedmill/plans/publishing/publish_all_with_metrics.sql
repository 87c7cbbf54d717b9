SELECT subject, delivery, TIMESTAMPTZ '2024-06-01 00:00:00+00' AS cret_ts,
    (SELECT count(*) - 3 FROM (DESCRIBE consumer_feed))::INTEGER AS input_columns,
    max(col_pos) AS output_columns,
    count(*) FILTER (col_pos = 8) AS rows_read,
    count(*) FILTER (col_pos = 8) AS rows_written,
    count(*) FILTER (col_pos = 8 AND consumer_key IS NULL) AS null_keys,
    count(*) FILTER (value IS NULL) AS null_cells
FROM current_rows JOIN cells USING (record_id)
GROUP BY subject, delivery
