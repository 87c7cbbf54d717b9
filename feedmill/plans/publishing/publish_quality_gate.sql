WITH counted AS (
    SELECT delivery, subject, row_count,
        count(*) FILTER (target_type <> 'string' AND is_filled) AS filled_cells,
        count(*) FILTER (is_filled AND value IS NULL) AS lost_cells
    FROM landed JOIN cells USING (record_id) JOIN deliveries USING (delivery)
    GROUP BY ALL
),
assessed AS (
    SELECT *, CASE
        WHEN 2 * row_count < (SELECT max(row_count) FROM deliveries WHERE delivery < counted.delivery)
            THEN 'too_few_rows'
        WHEN 100 * lost_cells > filled_cells THEN 'too_lossy'
        ELSE 'passed' END AS verdict
    FROM counted
)
SELECT *,
    verdict = 'passed' AND delivery = max(delivery) OVER (PARTITION BY subject, verdict) AS is_published
FROM assessed
