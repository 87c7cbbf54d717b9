WITH held AS (SELECT *, count(*) OVER (PARTITION BY output_name) AS holders FROM set_flags)
SELECT *, with_both / with_interest AS confidence,
    confidence * (SELECT count(*) FROM consumers) / with_purchase AS lift
FROM (
    SELECT interest.output_name AS interest_name, purchase.output_name AS purchase_name,
        count(*) AS with_both, interest.holders AS with_interest, purchase.holders AS with_purchase
    FROM held AS interest JOIN held AS purchase USING (consumer_key)
    WHERE interest.subject = 'hshld_int_dtl' AND purchase.subject = 'hshld_purchs_dtl'
    GROUP BY ALL
)
