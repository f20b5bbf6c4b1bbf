-- Each patent's distinct inventors.
SELECT DISTINCT patent_id, inventor_id
FROM inventor_feed WHERE patent_id <> '' AND inventor_id <> ''
