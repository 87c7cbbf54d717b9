WITH exported AS (SELECT unnest(['indiv_dtl', 'hshld_pct_dtl']) AS subject),
fields AS (
    SELECT record_id, subject, col_pos, if(target_type = 'string', trimmed, value) AS field
    FROM cells JOIN exported USING (subject)
    UNION ALL
    SELECT DISTINCT record_id, subject, unnest(range(1, 8)), regexp_replace(
        unnest([consumer_link, '2024-06-01T00:00:00.000Z', 'VENDOR', 'VENDOR',
            address_link, address_link, 'Y']),
        '^[\x00- ]+|[\x00- ]+$', '', 'g')
    FROM current_rows, exported
)
SELECT subject, line_text
FROM current_rows JOIN (
    SELECT record_id, subject, string_agg(
        CASE WHEN field = '' OR regexp_matches(field, '[|"\r\n]')
            THEN '"' || regexp_replace(field, '["\\]', '\\\0', 'g') || '"'
            ELSE coalesce(field, '') END,
        '|' ORDER BY col_pos) AS line_text
    FROM fields GROUP BY ALL
) USING (record_id)
