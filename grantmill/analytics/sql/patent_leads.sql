WITH lead_inventors AS (
    SELECT patent_id, name AS inventor_name, country AS inventor_country
    FROM ${inventor_links} JOIN ${clean_inventors} USING (inventor_id)
    WHERE inventor_sequence = 0
),
lead_owners AS (
    SELECT patent_id, name AS company_name
    FROM ${company_links} JOIN ${clean_companies} USING (company_id)
    WHERE assignee_sequence = 0
)
SELECT patent_id, title, year, inventor_name, inventor_country, company_name
FROM ${clean_patents} LEFT JOIN lead_inventors USING (patent_id)
LEFT JOIN lead_owners USING (patent_id)
