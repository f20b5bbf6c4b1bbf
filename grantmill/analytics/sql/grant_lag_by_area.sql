SELECT year, technology_area, count(*) AS patent_count, avg(grant_date - filing_date) AS mean_days,
       median(grant_date - filing_date) AS median_days
FROM ${clean_patents} JOIN ${primary_cpc} USING (patent_id)
WHERE year BETWEEN 1976 AND 2025 AND grant_date >= filing_date
GROUP BY ALL
