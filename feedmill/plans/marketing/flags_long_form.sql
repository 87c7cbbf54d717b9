SELECT consumer_key, output_name, subject, attribute_group,
    (count(*) OVER (PARTITION BY consumer_key, attribute_group))::INTEGER AS flags_in_group
FROM set_flags WHERE subject IN ('hshld_purchs_dtl', 'hshld_int_dtl')
