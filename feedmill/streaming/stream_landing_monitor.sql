SELECT to_timestamp(epoch_us(landed_at) // 21600000000 * 21600) AS window_start, delivery,
    count(*) AS row_count, count(*) - count(consumer_key) AS null_keys,
    count(*) FILTER (landed_at > announced_at) AS late_rows, count(*) FILTER (is_lossy) AS lossy_rows
FROM landed LEFT JOIN announced USING (delivery) JOIN (
    SELECT record_id, bool_or(is_filled AND value IS NULL) AS is_lossy
    FROM cells WHERE subject = 'hshld_pct_dtl' GROUP BY ALL
) USING (record_id)
GROUP BY ALL
