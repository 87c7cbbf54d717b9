SELECT person.st_cd,
    if(source_column[7] = '1', [0, 3, 6, 11, 16], [18, 25, 35, 45, 55, 65, 75])[1 + place // 3] AS age_from,
    ['M', 'F', 'U'][1 + place % 3] AS gender,
    count(DISTINCT address_key) FILTER (source_column ^@ 'ibe8' AND value = '1') AS observed_households,
    count(DISTINCT address_key) FILTER (source_column ^@ 'ibe7' AND value = '1') AS inferred_households
FROM people JOIN (
    SELECT *, TRY_CAST(source_column[9:] AS INTEGER) - 1 AS place
    FROM cells WHERE regexp_full_match(source_column, 'ibe[78]60[01]_[0-9]+') AND target_type = 'tinyint'
) USING (record_id)
GROUP BY ALL
