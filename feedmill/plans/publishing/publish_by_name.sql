WITH launches AS (
    SELECT *, (
        SELECT arg_max(delivery, line_no) FROM pointer_lines
        WHERE delivery IS NOT NULL AND appended_at <= requested_at
    ) AS delivery
    FROM publish_requests
),
outcomes AS (
    SELECT *, CASE WHEN attributes = 0 THEN 'unknown_table' WHEN delivery IS NULL THEN 'no_pointer'
        WHEN row_count = 0 THEN 'no_delivery' ELSE 'published' END AS status
    FROM (
        SELECT *,
            (SELECT count(*) FROM feed_dictionary WHERE subject = launches.subject) AS attributes,
            (SELECT count(*) FROM landed
             WHERE delivery = launches.delivery AND landed_at <= requested_at) AS row_count
        FROM launches
    )
)
SELECT request_id, subject, delivery, status,
    if(status = 'published', row_count, 0) AS rows_written,
    if(status = 'published', 7 + attributes, 0)::INTEGER AS columns_written,
    status = 'published' AND request_id = max(request_id) OVER (PARTITION BY subject, status) AS is_final
FROM outcomes
