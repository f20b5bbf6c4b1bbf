SELECT year, country, count(*) AS patent_count
FROM ${patent_countries} JOIN ${clean_patents} USING (patent_id)
WHERE year >= 1990 AND country IN ('US', 'CN')
GROUP BY ALL
ORDER BY year, country
