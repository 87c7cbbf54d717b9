SELECT record_id, output_name, target_type,
    (((whole + half) % (2 * half) + 2 * half) % (2 * half) - half)::INTEGER AS legacy_value
FROM (
    SELECT *, trunc(TRY_CAST(raw AS DOUBLE)) AS number,
        CASE target_type WHEN 'tinyint' THEN 128 WHEN 'smallint' THEN 32768 ELSE 2147483648 END AS half,
        CASE WHEN physical_type <> 'double' THEN TRY_CAST(raw AS HUGEINT) WHEN isnan(number) THEN 0
            ELSE greatest(least(number, 2147483647), -2147483648)::HUGEINT END AS whole
    FROM native_cells WHERE target_type LIKE '%int' AND physical_type <> 'boolean'
)
WHERE number NOT BETWEEN -half AND half - 1
