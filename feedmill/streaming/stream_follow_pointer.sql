WITH followed AS (
    SELECT line_no, delivery, row_count,
        last_value(if(row_count > 0, delivery, NULL) IGNORE NULLS) OVER so_far AS snapshot_delivery,
        coalesce(last_value(row_count IGNORE NULLS) OVER so_far, 0) AS snapshot_rows
    FROM pointer_lines LEFT JOIN deliveries USING (delivery)
    WINDOW so_far AS (ORDER BY line_no)
)
SELECT line_no,
    CASE WHEN delivery IS NULL THEN 'blank' WHEN row_count IS NULL THEN 'missing'
        WHEN delivery = lag(snapshot_delivery) OVER (ORDER BY line_no) THEN 'unchanged'
        ELSE 'published' END AS outcome,
    snapshot_delivery, snapshot_rows
FROM followed
