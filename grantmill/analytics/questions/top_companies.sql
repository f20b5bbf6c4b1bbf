-- The 20 largest named owners, including those without a country.
WITH link_counts AS (
    SELECT company_id, count(patent_id) AS patent_count
    FROM patent_companies
    GROUP BY company_id
)
SELECT company_id, name, country, patent_count
FROM link_counts JOIN companies USING (company_id)
WHERE name IS NOT NULL
ORDER BY patent_count DESC, company_id
LIMIT 20
