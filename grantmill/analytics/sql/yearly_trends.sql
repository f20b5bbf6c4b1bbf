SELECT year, count(*) AS patent_count
FROM ${clean_patents}
WHERE year BETWEEN 1976 AND 2025
GROUP BY ALL
ORDER BY ALL
