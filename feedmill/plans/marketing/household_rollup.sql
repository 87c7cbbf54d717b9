SELECT address_key AS hshld_lnk_key, members, head_key,
    string_agg(coalesce(flag, ''), '|' ORDER BY col_pos) AS numeric_values
FROM (
    SELECT address_key, count(*) AS members,
        first(consumer_key ORDER BY person.infer_rank_in_hshld NULLS LAST, consumer_key) AS head_key
    FROM people GROUP BY ALL
) JOIN (
    SELECT address_key, col_pos, max(value) FILTER (value IN ('0', '1')) AS flag
    FROM consumers JOIN cells USING (record_id) WHERE subject = 'hshld_int_dtl' GROUP BY ALL
) USING (address_key)
GROUP BY ALL
