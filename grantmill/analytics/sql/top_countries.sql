SELECT country, count(DISTINCT patent_id) AS patent_count
FROM ${inventor_links} JOIN ${clean_inventors} USING (inventor_id)
WHERE country IS NOT NULL
GROUP BY country
ORDER BY patent_count DESC, country
LIMIT 30
