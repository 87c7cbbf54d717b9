WITH RECURSIVE baskets AS (
    SELECT max(record_id) AS record_id FROM current_rows WHERE address_key IS NOT NULL GROUP BY address_key
),
items AS (
    SELECT record_id, col_pos, output_name FROM baskets JOIN cells USING (record_id)
    WHERE subject = 'hshld_purchs_dtl' AND target_type = 'tinyint' AND value = '1'
),
occurrences AS (
    SELECT record_id, 0 AS last_pos, []::VARCHAR[] AS names, count(*) OVER () AS total FROM baskets
    UNION ALL
    SELECT record_id, col_pos, list_append(names, output_name), total
    FROM occurrences JOIN items USING (record_id) WHERE col_pos > last_pos
    QUALIFY count(*) OVER (PARTITION BY names, output_name) >= greatest(5, total / 200)
)
SELECT array_to_string(names, ',') AS purchase_set, len(names)::INTEGER AS set_size,
    count(*) AS households, count(*) / total AS support
FROM occurrences WHERE len(names) > 0 GROUP BY names, total
