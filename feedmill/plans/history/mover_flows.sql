SELECT delivery, from_state, to_state, count(*) AS moves, avg(income_change) AS mean_income_change
FROM (
    SELECT delivery, lag(person.st_cd) OVER timeline AS from_state, person.st_cd AS to_state,
        income::BIGINT - lag(income) OVER timeline AS income_change
    FROM sightings JOIN individuals USING (record_id) JOIN facts USING (record_id)
    WHERE address_key IS NOT NULL
    WINDOW timeline AS (PARTITION BY consumer_key ORDER BY delivery)
    QUALIFY address_key <> lag(address_key) OVER timeline
)
GROUP BY ALL
