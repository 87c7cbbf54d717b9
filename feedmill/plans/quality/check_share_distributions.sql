WITH totals AS (
    SELECT record_id, distribution,
        if(count(corrected_value) = count(*), sum(TRY_CAST(corrected_value AS DECIMAL(5, 2))), NULL) AS total
    FROM cells JOIN (VALUES
        ('sex', 'miacs_01_001', 'miacs_01_002'),
        ('adult_age', 'miacs_01_032', 'miacs_01_038'),
        ('marital_status', 'miacs_12_001', 'miacs_12_004'),
        ('attainment', 'miacs_15_002', 'miacs_15_008'),
        ('industry', 'miacs_24_001', 'miacs_24_017')
    ) AS members(distribution, lowest, highest) ON source_column BETWEEN lowest AND highest
    GROUP BY ALL
)
SELECT delivery, distribution, count(*) - count(total) AS incomplete,
    count(*) FILTER (total BETWEEN 0.95 AND 1.05) AS as_fraction,
    count(*) FILTER (total BETWEEN 95 AND 105) AS as_percent,
    count(total) - as_fraction - as_percent AS inconsistent,
    ['percent', 'unknown', 'fraction'][2 + sign(as_fraction - as_percent)] AS share_unit
FROM landed JOIN totals USING (record_id)
GROUP BY delivery, distribution
