SELECT year, technology_area, count(*) AS patent_count
FROM ${clean_patents} JOIN ${primary_cpc} USING (patent_id)
WHERE year BETWEEN 1976 AND 2025
GROUP BY ALL
