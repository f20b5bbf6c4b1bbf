-- Each patent's distinct owners.
SELECT DISTINCT patent_id, company_id FROM ${company_links} WHERE patent_id IS NOT NULL
