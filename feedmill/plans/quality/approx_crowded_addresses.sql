SELECT address_key AS addr_lnk_key, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM landed WHERE address_key IS NOT NULL GROUP BY address_key
QUALIFY 500 * row_estimate >= total_rows
