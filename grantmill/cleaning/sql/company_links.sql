SELECT DISTINCT nullif(patent_id, '') AS patent_id, assignee_id AS company_id, assignee_sequence
FROM assignee_feed
WHERE assignee_id <> ''
