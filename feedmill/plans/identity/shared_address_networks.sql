WITH RECURSIVE stays AS (
    FROM (SELECT DISTINCT consumer_key AS member, address_key FROM landed)
    WHERE member IS NOT NULL AND address_key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY address_key) <= 10
),
reached AS (
    SELECT consumer_key, consumer_key AS member FROM sightings
    UNION
    SELECT consumer_key, others.member
    FROM reached JOIN stays USING (member) JOIN stays AS others USING (address_key)
)
SELECT consumer_key, min(member) AS network_key, count(DISTINCT member) AS network_size,
    count(DISTINCT address_key) AS network_addresses
FROM reached LEFT JOIN stays USING (member) GROUP BY ALL
