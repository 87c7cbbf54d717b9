SELECT consumer_key, min(consumer_key) OVER alike AS profile_key, count(*) OVER alike AS profile_size,
    list_count(profile)::INTEGER AS filled_attributes
FROM (
    SELECT consumer_key, list(value ORDER BY col_pos) AS profile
    FROM consumers JOIN cells USING (record_id) WHERE subject = 'poptn_dtl' GROUP BY ALL
)
WINDOW alike AS (PARTITION BY profile)
