SELECT feed, consumer_key AS hshld_int_dtl_key, audit.*, numeric_values
FROM headers JOIN (
    SELECT feed, record_id, string_agg(coalesce(value, ''), '|' ORDER BY entry.col_pos) AS numeric_values
    FROM (SELECT DISTINCT feed, record_id FROM headers)
    JOIN feed_dictionary AS entry ON entry.subject = 'hshld_int_dtl'
    LEFT JOIN all_cells USING (feed, record_id, output_name)
    GROUP BY ALL
) USING (feed, record_id)
