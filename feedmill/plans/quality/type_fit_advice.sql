WITH candidates AS (
    SELECT true AS is_integer, name, -(2 ** (bits - 1))::DECIMAL(38, 2) AS lowest, -lowest - 1 AS highest
    FROM (VALUES ('tinyint', 8), ('smallint', 16), ('int', 32), ('bigint', 64)) AS sizes(name, bits)
    UNION ALL
    SELECT false, format('decimal({},2)', digits),
        0.01 - (10 ** (digits - 2))::DECIMAL(30, 2) AS lowest, -lowest
    FROM range(3, 19) AS sizes(digits)
),
numbers AS (
    SELECT output_name, TRY_CAST(trimmed AS DECIMAL(38, 2)) AS number, held
    FROM (
        SELECT output_name, trimmed, count(*) AS held
        FROM landed JOIN cells USING (record_id) WHERE is_well_formed GROUP BY ALL
    )
),
fits AS (
    SELECT output_name, target_type, name, highest, coalesce(sum(held), 0)::BIGINT AS well_formed,
        100 * coalesce(sum(held) FILTER (number BETWEEN lowest AND highest), 0) >= 99 * well_formed AS is_enough
    FROM feed_dictionary JOIN candidates ON is_integer = (target_type LIKE '%int')
    LEFT JOIN numbers USING (output_name)
    WHERE target_type <> 'string' GROUP BY output_name, target_type, name, highest
)
SELECT output_name, target_type, well_formed,
    if(well_formed = 0, target_type, coalesce(arg_min(name, highest) FILTER (is_enough), 'string')) AS suggested_type,
    NOT bool_or(is_enough AND name = target_type) AS is_too_narrow
FROM fits GROUP BY output_name, target_type, well_formed
