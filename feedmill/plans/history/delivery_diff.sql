WITH continuing AS (
    SELECT consumer_key, older.address_key IS DISTINCT FROM newer.address_key AS address_changed,
        coalesce(list(now.subject) FILTER (was.value IS DISTINCT FROM now.value), []) AS changes
    FROM previous_consumers AS older JOIN consumers AS newer USING (consumer_key)
    JOIN cells AS was ON was.record_id = older.record_id
    JOIN cells AS now ON now.record_id = newer.record_id AND now.output_name = was.output_name
    GROUP BY ALL
)
SELECT consumer_key, if(address_changed OR len(changes) > 0, 'changed', 'unchanged') AS change_kind,
    address_changed, len(changes)::INTEGER AS changed_attributes,
    coalesce(array_to_string(list_sort(list_distinct(changes)), ','), '') AS changed_subjects
FROM continuing
UNION ALL
SELECT consumer_key, 'added', NULL, NULL, NULL FROM consumers ANTI JOIN continuing USING (consumer_key)
UNION ALL
SELECT consumer_key, 'removed', NULL, NULL, NULL
FROM previous_consumers ANTI JOIN continuing USING (consumer_key)
