SELECT DISTINCT nullif(patent_id, '') AS patent_id, inventor_id, inventor_sequence
FROM inventor_feed
WHERE inventor_id <> ''
