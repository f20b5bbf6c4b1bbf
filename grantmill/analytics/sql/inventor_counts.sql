-- Every inventor with the number of their links to a patent.
SELECT inventor_id, name, country, count(patent_id) AS patent_count
FROM ${clean_inventors} JOIN ${inventor_links} USING (inventor_id)
GROUP BY ALL
