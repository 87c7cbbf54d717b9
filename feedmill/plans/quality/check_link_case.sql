WITH links AS (
    SELECT 'consumer' AS link_kind, consumer_key AS link FROM landed
    UNION ALL SELECT 'address', address_key FROM landed
)
SELECT link_kind, link, count(*) AS row_count, upper(link) AS proper_link, (
    SELECT count(*) FROM links WHERE link_kind = odd.link_kind AND link = upper(odd.link)
) AS proper_rows
FROM links AS odd WHERE link <> upper(link) GROUP BY link_kind, link
