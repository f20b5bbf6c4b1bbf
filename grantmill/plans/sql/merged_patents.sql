-- The stored patents once the later delivery is merged in.
SELECT * FROM ${first_grants} ANTI JOIN ${newest_updates} USING (patent_id)
UNION ALL
SELECT patent_id, title, grant_date, patent_type, num_claims
FROM ${newest_updates} WHERE NOT is_withdrawn
