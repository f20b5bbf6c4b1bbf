-- Each patent's newest record in the later delivery.
SELECT patent_id, title, grant_date, patent_type, num_claims, is_withdrawn, line_no AS last_line_no,
       count(DISTINCT line_no) OVER (PARTITION BY patent_id) AS versions
FROM ${grant_versions}
WHERE source = 'patent_updates' AND patent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no DESC) = 1
