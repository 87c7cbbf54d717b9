SELECT delivery, output_name,
    count(*) FILTER (is_filled) AS filled,
    count(*) FILTER (is_filled AND NOT is_well_formed) AS malformed,
    count(*) FILTER (is_well_formed AND value IS NULL) AS overflowed,
    filled - malformed - overflowed AS kept,
    count(*) FILTER (is_filled AND corrected_value IS NULL) AS lost_if_corrected
FROM landed JOIN cells USING (record_id) WHERE target_type <> 'string'
GROUP BY delivery, output_name
