WITH launches AS (
    SELECT *, (
        SELECT arg_max(delivery, line_no) FROM pointer_lines
        WHERE delivery IS NOT NULL AND appended_at <= requested_at
    ) AS delivery
    FROM publish_requests
),
records AS (
    SELECT record_id, subject, list(value ORDER BY col_pos) AS fields FROM cells GROUP BY ALL
),
stored AS (
    SELECT subject, record_id, consumer_key, address_key, requested_at
    FROM launches JOIN landed USING (delivery) WHERE landed_at <= requested_at
    QUALIFY request_id = max(request_id) OVER (PARTITION BY subject)
),
compared AS (
    SELECT subject, consumer_key, max(requested_at) AS loaded,
        count(requested_at) AS n_stored, count(*) - count(requested_at) AS n_due
    FROM (
        SELECT subject, consumer_key, address_key, fields, requested_at
        FROM stored JOIN records USING (record_id, subject)
        UNION ALL
        SELECT subject, consumer_key, address_key, fields, NULL
        FROM current_rows JOIN records USING (record_id)
    )
    GROUP BY subject, consumer_key, address_key, fields
)
SELECT subject, date_trunc('millisecond', max(loaded)) AS cret_ts,
    sum(n_stored)::BIGINT AS stored_rows, sum(n_due)::BIGINT AS due_rows,
    sum(least(n_stored, n_due))::BIGINT AS matched_rows,
    due_rows - matched_rows AS missing_rows, stored_rows - matched_rows AS surplus_rows,
    count(DISTINCT consumer_key) FILTER (n_stored <> n_due) AS affected_keys,
    CASE WHEN stored_rows = 0 THEN 'absent' WHEN surplus_rows > 0 THEN 'stale'
        WHEN missing_rows > 0 THEN 'incomplete' ELSE 'current' END AS status
FROM compared GROUP BY subject
