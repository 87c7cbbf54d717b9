SELECT delivery, coalesce(announced.announcements, 0) AS announcements, announced_at,
    count(record_id) AS row_count, max(landed_at) AS last_landed_at,
    count(*) FILTER (landed_at > announced_at) AS late_rows,
    CASE WHEN row_count = 0 THEN 'missing' WHEN announced_at IS NULL THEN 'unannounced'
        WHEN delivery = (FROM current_delivery) THEN 'current'
        WHEN delivery > (FROM current_delivery) THEN 'withdrawn' ELSE 'superseded' END AS status
FROM announced FULL JOIN landed USING (delivery)
GROUP BY delivery, announced.announcements, announced_at
