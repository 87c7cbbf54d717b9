SELECT delivery, days_waited, count(*) AS new_rows, max(reached) AS landed_share
FROM (
    SELECT delivery, cume_dist() OVER (PARTITION BY delivery ORDER BY landed_at) AS reached,
        greatest(0, ceil((epoch_us(landed_at) - epoch_us(announced_at)) / 86400e6))::INTEGER AS days_waited
    FROM landed JOIN announced USING (delivery)
)
GROUP BY ALL
