WITH interests AS (
    SELECT person.st_cd, output_name, col_pos, count(*) OVER (PARTITION BY output_name) AS everywhere
    FROM set_flags JOIN individuals USING (record_id) WHERE subject = 'hshld_int_dtl'
)
SELECT st_cd, output_name, holders,
    100 * holders * (SELECT count(*) FROM people) / (residents * everywhere) AS interest_index,
    (row_number() OVER (PARTITION BY st_cd ORDER BY holders / everywhere DESC, col_pos))::INTEGER AS index_rank
FROM (SELECT *, count(*) AS holders FROM interests GROUP BY ALL)
JOIN (SELECT person.st_cd, count(*) AS residents FROM people GROUP BY ALL) USING (st_cd)
WHERE holders >= 5 QUALIFY index_rank <= 10
