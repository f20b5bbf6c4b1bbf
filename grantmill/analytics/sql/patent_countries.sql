-- Each patent's distinct inventor countries.
SELECT DISTINCT patent_id, country
FROM ${team_members} JOIN ${clean_inventors} USING (inventor_id)
WHERE country IS NOT NULL
