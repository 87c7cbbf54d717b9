WITH shares AS (
    SELECT delivery AS side, output_name, value, count(*) / any_value(row_count) AS share
    FROM landed JOIN cells USING (record_id) JOIN deliveries USING (delivery) GROUP BY ALL
),
paired AS (
    SELECT delivery, output_name, previous_delivery, value,
        sum(if(side = delivery, share, 0)) AS newer, sum(if(side = delivery, 0, share)) AS older
    FROM deliveries JOIN shares ON side IN (delivery, previous_delivery)
    WHERE previous_delivery IS NOT NULL GROUP BY ALL
)
SELECT delivery, output_name, previous_delivery, sum(abs(newer - older)) / 2 AS distance,
    sum(if(value IS NULL, newer, 0)) AS null_share, sum(if(value IS NULL, older, 0)) AS previous_null_share
FROM paired GROUP BY ALL
