-- Each patent's first record that is not withdrawn.
SELECT patent_id, title, grant_date, patent_type, num_claims
FROM ${grant_versions}
WHERE source = 'patent_feed' AND patent_id IS NOT NULL AND NOT is_withdrawn
QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
