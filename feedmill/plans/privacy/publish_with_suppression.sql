WITH versions AS (
    SELECT record_id, consumer_key FROM sightings JOIN individuals USING (record_id)
    QUALIFY (address_key, person) IS DISTINCT FROM
        lag((address_key, person)) OVER (PARTITION BY consumer_key ORDER BY delivery)
),
fills AS (SELECT record_id, subject, count(value) AS filled FROM cells GROUP BY ALL),
stored AS (
    SELECT subject AS table_name, consumer_key, filled FROM current_rows JOIN fills USING (record_id)
    UNION ALL
    SELECT 'individual_history', consumer_key, filled
    FROM versions JOIN fills USING (record_id) WHERE subject = 'indiv_dtl'
),
opted_out AS (
    SELECT lower(regexp_replace(consumer_link, '^[\x00- ]+|[\x00- ]+$', '', 'g')) AS link
    FROM opt_out_requests WHERE requested_at <= TIMESTAMPTZ '2024-06-01 00:00:00+00'
)
SELECT table_name, consumer_key, count(*) AS row_count, sum(filled)::BIGINT AS filled_cells
FROM stored ANTI JOIN opted_out ON lower(consumer_key) = link
GROUP BY ALL
