WITH offered AS (
    SELECT 'consumer_feed' AS feed, column_name, column_type, null_rows
    FROM (DESCRIBE consumer_feed) JOIN (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM consumer_feed)
        ON COLUMNS(*) INTO NAME column_name VALUE null_rows
    ) USING (column_name)
    UNION ALL
    SELECT 'typed_feed', column_name, column_type, null_rows
    FROM (DESCRIBE typed_feed) JOIN (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM typed_feed)
        ON COLUMNS(*) INTO NAME column_name VALUE null_rows
    ) USING (column_name)
),
required AS (
    SELECT unnest(['consumer_feed', 'typed_feed']) AS feed, *, true AS is_required
    FROM (
        SELECT source_column AS column_name, subject FROM feed_dictionary
        UNION VALUES ('consumer_link', NULL), ('address_link', NULL)
    )
),
findings AS (
    SELECT feed, column_name,
        CASE WHEN is_required IS NULL THEN 'extra' WHEN column_type IS NULL THEN 'missing'
            ELSE 'present' END AS status,
        subject,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(column_type, ' ', 1)) END AS physical_type,
        null_rows::BIGINT AS null_rows
    FROM offered FULL JOIN required USING (feed, column_name)
)
SELECT *, if(subject IS NULL, NULL, NOT EXISTS (
    FROM findings AS gap WHERE gap.feed = findings.feed AND gap.status = 'missing'
        AND coalesce(gap.subject, findings.subject) = findings.subject
)) AS subject_publishable
FROM findings
