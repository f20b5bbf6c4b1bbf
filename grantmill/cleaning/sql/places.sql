-- Each location's first record.
SELECT location_id, nullif(disambig_country, '') AS country, nullif(disambig_city, '') AS city,
       nullif(disambig_state, '') AS state
FROM location_feed
WHERE location_id <> ''
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no) = 1
