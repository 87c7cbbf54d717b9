SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(ibe|miacs_)[0-9]'))
FROM consumer_feed JOIN current_delivery USING (delivery) JOIN (
    SELECT record_id,
        string_agg(field, '|' ORDER BY source_column) FILTER (source_column ^@ 'ibe') AS ibe_values,
        string_agg(field, '|' ORDER BY source_column) FILTER (source_column ^@ 'miacs') AS miacs_values
    FROM (
        SELECT *, coalesce('"' || regexp_replace(raw, '["\\]', '\\\0', 'g') || '"', '') AS field
        FROM text_cells
    )
    GROUP BY record_id
) USING (record_id)
