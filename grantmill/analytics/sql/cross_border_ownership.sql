WITH invented AS (
    SELECT patent_id, country AS inventor_country,
           count(*) OVER (PARTITION BY country) AS all_patents
    FROM ${patent_countries}
)
SELECT inventor_country, country AS owner_country, count(DISTINCT patent_id) AS patent_count,
       patent_count / min(all_patents) AS share
FROM invented JOIN ${holdings} USING (patent_id) JOIN ${clean_companies} USING (company_id)
WHERE country IS NOT NULL
GROUP BY inventor_country, owner_country
