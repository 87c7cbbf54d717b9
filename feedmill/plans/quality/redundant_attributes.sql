SELECT output_name, subject, if(non_null = 0, 'empty', 'copy') AS finding,
    if(non_null = 0, NULL, first(output_name) OVER alike) AS copy_of, non_null
FROM (
    SELECT output_name, subject, col_pos, count(value) AS non_null,
        list(value ORDER BY record_id) AS content
    FROM current_rows JOIN cells USING (record_id) GROUP BY ALL
)
WINDOW alike AS (PARTITION BY content ORDER BY subject, col_pos)
QUALIFY non_null = 0 OR row_number() OVER alike > 1
