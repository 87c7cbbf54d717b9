SELECT cohort, later.delivery, count(*) AS cohort_size, count(here.record_id) AS present,
    count(here.record_id) FILTER (later.delivery > cohort AND earlier.record_id IS NULL) AS returned,
    present / cohort_size AS retention
FROM (SELECT consumer_key, min(delivery) AS cohort FROM sightings GROUP BY ALL) AS members
JOIN deliveries AS later ON later.delivery >= cohort
LEFT JOIN sightings AS here
    ON here.consumer_key = members.consumer_key AND here.delivery = later.delivery
LEFT JOIN sightings AS earlier
    ON earlier.consumer_key = members.consumer_key AND earlier.delivery = later.previous_delivery
GROUP BY cohort, later.delivery
