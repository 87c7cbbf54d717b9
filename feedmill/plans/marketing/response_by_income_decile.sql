SELECT *, responders / consumers AS response_rate,
    sum(responders) OVER (ORDER BY decile) / nullif(sum(responders) OVER (), 0) AS cumulative_gain
FROM (
    SELECT decile, count(*) AS consumers, min(income) AS min_income, max(income) AS max_income,
        count(*) FILTER (responder = 'Y') AS responders
    FROM (
        SELECT *, (1 + 10 * (rank() OVER (ORDER BY income DESC) - 1) // count(*) OVER ())::INTEGER AS decile
        FROM people WHERE income IS NOT NULL AND responder IN ('Y', 'N')
    )
    GROUP BY decile
)
